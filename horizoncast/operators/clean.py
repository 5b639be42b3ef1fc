"""Projection, casting, filtering and de-duplication of raw rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizoncast import presets
from horizoncast.functions import date_from_parts, is_missing, valid_value


def normalize_columns(df: DataFrame, *, keys: Sequence[str] = ("site_id",),
                      measures: Sequence[str] = presets.INDEX_MEASURES,
                      rename: Mapping[str, str] | None = None,
                      measure_type: str = "double") -> DataFrame:
    """Daily layout of raw index rows: keys, ``date`` and the measures, lower-case.

    Column names are lower-cased (and optionally renamed) first; the date is built
    from ``yyyy``/``mm``/``dd`` and rows whose parts form no real date are dropped.
    Values are kept as stored: -1, NaN and null survive.
    """
    df = df.toDF(*[c.lower() for c in df.columns])
    if rename:
        df = df.withColumnsRenamed({k.lower(): v for k, v in rename.items()})
    out = df.select(
        *keys,
        date_from_parts("yyyy", "mm", "dd").alias("date"),
        *[F.col(c).cast(measure_type).alias(c) for c in measures],
    )
    return out.where(F.col("date").isNotNull())


def cast_measures(df: DataFrame, columns: Sequence[str] | None = None,
                  to: str = "float") -> DataFrame:
    """Cast measures to single precision.

    Without ``columns`` every floating or integral non-key column is cast; dates,
    timestamps, strings and the listed keys stay as they are.
    """
    if columns is None:
        numeric = {"double", "float", "int", "bigint", "smallint", "tinyint"}
        columns = [f.name for f in df.schema.fields
                   if f.dataType.simpleString() in numeric and not f.name.endswith("_id")]
    return df.withColumns({c: F.col(c).cast(to) for c in columns})


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is null or NaN (negative values stay)."""
    cond = None
    for c in columns:
        m = is_missing(c)
        cond = m if cond is None else (cond | m)
    return df.where(~cond)


def filter_complete(df: DataFrame, columns: Sequence[str] = presets.INDEX_MEASURES) -> DataFrame:
    """Keep rows whose listed columns are all present, not NaN and non-negative."""
    cond = None
    for c in columns:
        v = valid_value(c)
        cond = v if cond is None else (cond & v)
    return df.where(cond)


def complete_flag(columns: Sequence[str] = presets.INDEX_MEASURES):
    """Column expression: all listed values are present, not NaN and non-negative."""
    cond = None
    for c in columns:
        v = valid_value(c)
        cond = v if cond is None else (cond & v)
    return cond


def sentinels_to_null(df: DataFrame, columns: Sequence[str],
                      codes: Sequence[float] | Mapping[str, Sequence[float]] = presets.SOLAR_FILL_CODES
                      ) -> DataFrame:
    """Turn fill codes and NaN into nulls.

    Codes are compared in each column's own type, so a float 999.9 matches the
    code 999.9 written as a float.  ``codes`` may be one list for all columns or a
    per-column mapping.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = {}
    for c in columns:
        cs = codes.get(c, []) if isinstance(codes, Mapping) else codes
        col = F.col(c)
        bad = F.isnan(col)
        if cs:
            bad = bad | col.isin(*[F.lit(v).cast(types[c]) for v in cs])
        out[c] = F.when(~bad, col)
    return df.withColumns(out)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Planned as a grouped ``max`` over a struct that leads with the ordering fields.
    Spark sorts the rows of a task for it, so rows are first dealt into partitions of
    bounded size by key and order: memory does not depend on how large the files read
    are, and a key holding a third of all rows still costs one partial row per task.
    Rows of keys and order alone are first reduced by a hashed ``max`` of the last field.
    """
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = [c for c in columns if c not in order]
    if payload:
        dealt = dict.fromkeys([*keys, *order])
        rows = df.select(*dict.fromkeys([*dealt, *payload])).hint("rebalance", *[F.col(c) for c in dealt])
    else:
        rows = df.groupBy(*keys, *order[:-1]).agg(F.max(order[-1]).alias(order[-1]))
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in payload])
    best = rows.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys,
                       *[F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order) if c in columns],
                       *[F.col(f"_best.{c}").alias(c) for c in payload])


def lookup_day(days: DataFrame, day, *, keys: Sequence[str] = ("site_id",)) -> tuple[DataFrame, DataFrame]:
    """Rows of one given day, and a report of the keys lacking it.

    Returns ``(rows, missing)``; ``missing`` lists each key of ``days`` without a row
    for ``day`` with a reason, instead of raising, so many series can be checked at once.
    """
    d = F.lit(day).cast("date")
    rows = days.where(F.col("date") == d)
    missing = (days.select(*keys).distinct()
               .join(rows.select(*keys), list(keys), "left_anti")
               .withColumn("reason", F.concat(F.lit("no row for "), d.cast("string"))))
    return rows, missing


def slice_time_range(df: DataFrame, start=None, end=None, *, time: str = "date",
                     drop: Sequence[str] = ()) -> DataFrame:
    """Rows with ``start <= time < end``; a missing bound is open.  Drops ``drop``."""
    t = F.col(time)
    if start is not None:
        df = df.where(t >= F.lit(start).cast(df.schema[time].dataType))
    if end is not None:
        df = df.where(t < F.lit(end).cast(df.schema[time].dataType))
    return df.drop(*drop) if drop else df


def last_n_rows(df: DataFrame, n: int, *, keys: Sequence[str], time: str) -> DataFrame:
    """The latest ``n`` rows per key (a per-group top-k)."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(F.col(time).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
