"""Window operators over keyed series: fills, lags, rolling statistics, labels.

Windows over *daily* rows are partitioned by the entity keys: a series holds at
most one row per calendar day, so a partition is bounded by the calendar span no
matter how much raw data a key has.  Operators over raw sub-daily readings
(``forward_fill``) also partition by a time bucket and carry values across bucket
borders through a small per-bucket table, so one very busy series still spreads
over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from horizoncast import presets
from horizoncast.functions import utc_date


def time_bucket(time: str, dtype: str, days: int) -> Column:
    """Integer bucket of ``days`` width for a date or timestamp column."""
    if dtype == "date":
        return F.floor(F.unix_date(F.col(time)) / days)
    return F.floor(F.unix_seconds(F.col(time)) / (days * 86_400))


def carry_last(df: DataFrame, columns: Sequence[str], *, keys: Sequence[str],
               order: Sequence[str], bucket: Column) -> DataFrame:
    """Replace each column by its last non-null value at or before the row.

    "Last" follows ``order`` within ``keys``.  The work is split by ``bucket``
    (a coarse function of the order, such as a 30-day period): values are filled
    inside each ``(keys, bucket)`` window, and a per-bucket table of last values,
    one row per key and bucket, supplies what comes in from earlier buckets.
    """
    b = "_carry_bucket"
    base = df.withColumn(b, bucket)
    w_in = (Window.partitionBy(*keys, b).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = base.withColumns({f"_in_{c}": F.last(c, ignorenulls=True).over(w_in) for c in columns})
    rank = F.struct(*[F.col(o) for o in order])
    per_bucket = base.groupBy(*keys, b).agg(*[
        F.max(F.struct(F.when(F.col(c).isNotNull(), rank).alias("o"), F.col(c).alias("v")))["v"]
        .alias(f"_last_{c}") for c in columns])
    w_b = (Window.partitionBy(*keys).orderBy(b)
           .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(*keys, b, *[F.last(f"_last_{c}", ignorenulls=True).over(w_b)
                                          .alias(f"_carry_{c}") for c in columns])
    out = inside.join(carry, [*keys, b], "left")
    return out.select(*[F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")).alias(c)
                        if c in columns else F.col(c) for c in df.columns])


def forward_fill(df: DataFrame, columns: Sequence[str], *, keys: Sequence[str], time: str,
                 bucket_days: int = 30) -> DataFrame:
    """Carry the last known value forward per key and column, without limit.

    Leading nulls stay null.  ``time`` must be unique within a key.
    """
    dtype = df.schema[time].dataType.simpleString()
    return carry_last(df, columns, keys=keys, order=[time],
                      bucket=time_bucket(time, dtype, bucket_days))


def _w(keys: Sequence[str], time: str):
    return Window.partitionBy(*keys).orderBy(time)


def lag_features(df: DataFrame, columns: Sequence[str], lags: Sequence[int] = (1, 2, 3), *,
                 keys: Sequence[str], time: str, name: str = "{c}_lag_{k}") -> DataFrame:
    """Values k rows back within each series (rows, not calendar days)."""
    w = _w(keys, time)
    return df.withColumns({name.format(c=c, k=k): F.lag(c, k).over(w)
                           for c in columns for k in lags})


def calendar_lag_features(df: DataFrame, columns: Sequence[str], lags: Sequence[int] = (1, 2, 3), *,
                          keys: Sequence[str], time: str = "date",
                          name: str = "{c}_lag_{k}") -> DataFrame:
    """Values exactly k calendar days earlier; null when that day has no row.

    Uses a range frame on the day number, so one sort serves all lags and no
    rows are added for missing days.  Dates must be unique within a key.
    """
    day = F.unix_date(F.col(time))
    out = {}
    for k in lags:
        w = Window.partitionBy(*keys).orderBy(day).rangeBetween(-k, -k)
        for c in columns:
            out[name.format(c=c, k=k)] = F.max(c).over(w)
    return df.withColumns(out)


def rolling(df: DataFrame, column: str, n: int, how: str, *, keys: Sequence[str], time: str,
            name: str, min_periods: int | None = None) -> DataFrame:
    """Trailing ``n``-row statistic including the current row.

    The value is null unless the window holds ``min_periods`` (default ``n``)
    non-null values, so the first rows of a series and windows touching a null
    stay null.
    """
    fns: dict[str, Callable[[str], Column]] = {"mean": F.avg, "min": F.min, "max": F.max,
                                               "sum": F.sum}
    f = _w(keys, time).rowsBetween(1 - n, Window.currentRow)
    need = n if min_periods is None else min_periods
    return df.withColumn(name, F.when(F.count(column).over(f) >= need, fns[how](column).over(f)))


def resample_daily(df: DataFrame, columns: Sequence[str], *, keys: Sequence[str], time: str,
                   date: str = "date") -> DataFrame:
    """Mean per key and UTC day over non-null values, on a complete calendar.

    Every day from a key's first to its last reading day appears; days without
    readings are all-null rows.  Averages are partial aggregates, so a busy key
    is combined inside each task before the shuffle.
    """
    daily = (df.withColumn(date, utc_date(time))
             .groupBy(*keys, date)
             .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]))
    return with_calendar(daily, keys=keys, date=date)


def daily_spine(df: DataFrame, *, keys: Sequence[str], date: str = "date") -> DataFrame:
    """Every calendar day between each key's first and last day."""
    span = df.groupBy(*keys).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    return span.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(date))


def with_calendar(daily: DataFrame, *, keys: Sequence[str], date: str = "date") -> DataFrame:
    """Left-join daily rows onto the complete calendar of each key."""
    return daily_spine(daily, keys=keys, date=date).join(daily, [*keys, date], "left")


def horizon_labels(df: DataFrame, column: str = "ap", *, keys: Sequence[str], time: str = "date",
                   threshold: float = presets.AP_STORM_THRESHOLD,
                   horizons: Sequence[int] = presets.HORIZONS, unknown: str = "zero",
                   name: str = "label_h{h}") -> DataFrame:
    """Whether the value reaches ``threshold`` exactly h rows later, per horizon.

    ``unknown="zero"`` labels a missing future 0 (the published behaviour);
    ``unknown="null"`` leaves it null so such rows can be excluded.
    """
    w = _w(keys, time)
    out = {}
    for h in horizons:
        nxt = F.lead(column, h).over(w)
        lab = F.when(nxt.isNotNull() & ~F.isnan(nxt), (nxt >= threshold).cast("int"))
        out[name.format(h=h)] = F.coalesce(lab, F.lit(0)) if unknown == "zero" else lab
    return df.withColumns(out)


def labels_long(df: DataFrame, *, keys: Sequence[str], time: str = "date",
                horizons: Sequence[int] = presets.HORIZONS, name: str = "label_h{h}") -> DataFrame:
    """Wide horizon labels as rows ``(keys, time, horizon_days, label)``."""
    pairs = [F.struct(F.lit(h).alias("horizon_days"), F.col(name.format(h=h)).alias("label"))
             for h in horizons]
    return df.select(*keys, time, F.inline(F.array(*pairs)))


def trim_unlabeled_tail(df: DataFrame, n: int = max(presets.HORIZONS), *, keys: Sequence[str],
                        time: str = "date") -> DataFrame:
    """Drop each series' last ``n`` rows, whose labels are not yet known."""
    marker = F.lead(F.lit(1), n).over(_w(keys, time))
    return df.withColumn("_has_future", marker).where(F.col("_has_future").isNotNull()).drop("_has_future")


def order_series(df: DataFrame, *, keys: Sequence[str], time: str,
                 name: str = "row_index") -> DataFrame:
    """Number each series' rows in time order from zero."""
    return df.withColumn(name, (F.row_number().over(_w(keys, time)) - 1).cast("bigint"))


def last_n(df: DataFrame, n: int, *, keys: Sequence[str], time: str) -> DataFrame:
    """The latest ``n`` rows of every series (planned as a per-group top-k)."""
    w = Window.partitionBy(*keys).orderBy(F.col(time).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def find_missing_days(df: DataFrame, *, keys: Sequence[str], time: str = "date") -> DataFrame:
    """Calendar days strictly inside each series' span that have no row."""
    days = df.select(*keys, time).distinct()
    prev = F.lag(time, 1).over(_w(keys, time))
    gaps = (days.withColumn("_prev", prev)
            .where(F.datediff(F.col(time), F.col("_prev")) > 1))
    return gaps.select(*keys, F.explode(F.sequence(F.date_add("_prev", 1),
                                                   F.date_sub(time, 1))).alias(time))
