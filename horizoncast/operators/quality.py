"""Data-quality rules evaluated in one aggregation pass, reported as rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType,
                               StructField, StructType)

from horizoncast.functions import is_missing
from horizoncast.session import shared_dir, write_report


@dataclass(frozen=True)
class Rule:
    """One expectation: ``between`` (inclusive, optional upper bound), ``not_null``
    or ``exists``."""

    kind: str
    column: str
    min_value: float | None = None
    max_value: float | None = None


def between(column: str, lo: float | None, hi: float | None = None) -> Rule:
    return Rule("between", column, lo, hi)


def not_null(column: str) -> Rule:
    return Rule("not_null", column)


def exists(column: str) -> Rule:
    return Rule("exists", column)


REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("rule", StringType()),
    StructField("column_name", StringType()), StructField("min_value", DoubleType()),
    StructField("max_value", DoubleType()), StructField("n_rows", LongType()),
    StructField("n_null", LongType()), StructField("n_unexpected", LongType()),
    StructField("success", BooleanType()),
])


class ValidationError(Exception):
    """Raised when a suite fails and the caller asked for ``on_fail='raise'``."""


def validate_suite(df: DataFrame, rules: Sequence[Rule], *, table_name: str,
                   on_fail: str = "report") -> DataFrame:
    """Evaluate every rule in one aggregate over ``df`` and report one row per rule.

    ``between`` ignores null and NaN and counts values outside the inclusive
    bounds; ``not_null`` counts nulls; ``exists`` checks the column name
    (case-insensitive).  With ``on_fail='raise'`` a failing rule raises
    ``ValidationError``; by default failures are only reported.
    """
    present = {c.lower(): t for c, t in df.dtypes}
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    entries = []
    for i, r in enumerate(rules):
        has = r.column.lower() in present
        if r.kind == "exists" or not has:
            n_null = F.lit(0).cast("bigint")
            n_bad = F.lit(0 if has else 1).cast("bigint")
            if r.kind != "exists":
                n_bad = F.col("n_rows")
        else:
            c = F.col(r.column)
            miss = is_missing(c) if present[r.column.lower()] in ("double", "float") else c.isNull()
            aggs.append(F.count_if(miss).alias(f"_null{i}"))
            if r.kind == "not_null":
                aggs.append(F.count_if(c.isNull()).alias(f"_bad{i}"))
            else:
                out = F.lit(False)
                if r.min_value is not None:
                    out = out | (c < F.lit(r.min_value))
                if r.max_value is not None:
                    out = out | (c > F.lit(r.max_value))
                aggs.append(F.count_if(~miss & out).alias(f"_bad{i}"))
            n_null, n_bad = F.col(f"_null{i}"), F.col(f"_bad{i}")
        entries.append(F.struct(
            F.lit(table_name).alias("table_name"), F.lit(r.kind).alias("rule"),
            F.lit(r.column).alias("column_name"),
            F.lit(r.min_value).cast("double").alias("min_value"),
            F.lit(r.max_value).cast("double").alias("max_value"),
            F.col("n_rows").alias("n_rows"), n_null.cast("bigint").alias("n_null"),
            n_bad.cast("bigint").alias("n_unexpected"),
            (n_bad == 0).alias("success")))
    report = df.agg(*aggs).select(F.inline(F.array(*entries)))
    if on_fail == "raise":
        failed = report.where(~F.col("success")).select("rule", "column_name").collect()
        if failed:
            names = ", ".join(f"{r.rule}({r.column_name})" for r in failed)
            raise ValidationError(f"{table_name}: failed rules: {names}")
    return report


def raise_if_any(failed: DataFrame, what: str) -> None:
    """Raise ``ValidationError`` if there are failing rows, all of which a stored report lists."""
    spark = failed.sparkSession
    path = write_report(failed, shared_dir(spark), "failed-checks")
    count = spark.read.schema(failed.schema).parquet(path).count()
    if count:
        raise ValidationError(f"{what}: {count}, listed in {path}")


def expect_columns(spark: SparkSession, tables: dict[str, Sequence[str]],
                   required: dict[str, Sequence[str]]) -> DataFrame:
    """One row per (table, required column): whether the table has it (any case).

    ``tables`` maps a table name to its column names (schemas only, no data read).
    """
    rows = []
    for name, cols in tables.items():
        have = {c.lower() for c in cols}
        rows += [(name, c, c.lower() in have) for c in required[name]]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def expect_row_count(series: DataFrame, rows: DataFrame, *, keys: Sequence[str], time: str = "date",
                     min_rows: int = 7, lookback_days: int = 7, strict: bool = False) -> DataFrame:
    """Guard that each expected series has ``min_rows`` rows in its look-back slice.

    ``series`` lists the expected keys (so empty series show with 0 rows).  The
    slice is ``[as_of - lookback_days, as_of)`` where ``as_of`` is the series'
    newest date.  In strict mode a failing series raises ``ValidationError``.
    """
    w = rows.groupBy(*keys).agg(F.max(time).alias("as_of"))
    sliced = (rows.join(w, list(keys))
              .where((F.col(time) >= F.date_sub("as_of", lookback_days)) & (F.col(time) < F.col("as_of")))
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")))
    out = (series.select(*keys).distinct().join(w, list(keys), "left").join(sliced, list(keys), "left")
           .select(*keys, "as_of", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                   F.lit(min_rows).alias("min_rows")))
    out = out.withColumn("success", F.col("n_rows") >= F.col("min_rows"))
    if strict:
        raise_if_any(out.where(~F.col("success")), f"series without {min_rows} recent rows")
    return out
