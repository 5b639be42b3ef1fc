"""Joins of series: exact-time, by date, as-of (point in time) and span-limited."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizoncast.functions import utc_date
from horizoncast.operators.timeseries import carry_last, daily_spine, time_bucket


def join_feeds(left: DataFrame, right: DataFrame, *, keys: Sequence[str], time: str,
               how: str = "inner") -> DataFrame:
    """Equi-join two sensor feeds on keys and the exact timestamp."""
    return left.join(right, [*keys, time], how)


def feature_view(base: DataFrame, *others: DataFrame, on: Sequence[str] = ("date",),
                 how: str = "left", broadcast_global: bool = False) -> DataFrame:
    """Join feature tables onto a base table on ``on`` columns, left by default.

    With ``broadcast_global`` the other tables are one global daily series (at
    most one row per date), whose size is bounded by the calendar, so they are
    broadcast onto the keyed base instead of shuffling it.
    """
    out = base
    for o in others:
        out = out.join(F.broadcast(o) if broadcast_global else o, list(on), how)
    return out


def point_in_time_join(left: DataFrame, right: DataFrame, *, keys: Sequence[str],
                       left_time: str, right_time: str, right_cols: Sequence[str],
                       tiebreak: Sequence[str] = (), bucket_days: int = 7) -> DataFrame:
    """For each left row, the newest right row of its key at or before its time.

    Right rows with equal time are ordered by ``tiebreak`` (larger wins).  Left
    and right are unioned and the right payload is carried forward in time order,
    bucketed by ``bucket_days`` so one busy key spreads over many tasks; right
    rows come before left rows at equal times, so ``right_time <= left_time``
    matches.  Left rows keep all columns; right columns are null when nothing
    had arrived.  Rows arriving after a left row's time never change it.
    """
    payload = F.struct(*[F.col(c) for c in right_cols])
    ties = [F.col(t) for t in tiebreak]
    r = right.select(*keys, F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
                     *[t.alias(f"_tb{i}") for i, t in enumerate(ties)],
                     payload.alias("_payload"), F.lit(None).alias("_left"))
    lcols = F.struct(*[F.col(c) for c in left.columns])
    l_ = left.select(*keys, F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
                     *[F.lit(None).cast(right.schema[t].dataType).alias(f"_tb{i}")
                       for i, t in enumerate(tiebreak)],
                     F.lit(None).cast(r.schema["_payload"].dataType).alias("_payload"),
                     lcols.alias("_left"))
    r = r.withColumn("_left", F.lit(None).cast(l_.schema["_left"].dataType))
    both = r.unionByName(l_)
    dtype = both.schema["_t"].dataType.simpleString()
    order = ["_t", "_side", *[f"_tb{i}" for i in range(len(ties))]]
    filled = carry_last(both, ["_payload"], keys=keys, order=order,
                        bucket=time_bucket("_t", dtype, bucket_days))
    out = filled.where(F.col("_side") == 1)
    return out.select(*[F.col(f"_left.{c}").alias(c) for c in left.columns],
                      *[F.col(f"_payload.{c}").alias(c) for c in right_cols])


def align_to_spine(target: DataFrame, spine: DataFrame, *, keys: Sequence[str],
                   date: str = "date") -> DataFrame:
    """Rows of a global daily series inside each key's inclusive date span.

    The span of each key is expanded to its calendar days and equi-joined on the
    date with the target, which holds at most one row per day and is broadcast.
    """
    days = daily_spine(spine, keys=keys, date=date)
    return days.join(F.broadcast(target), [date], "inner")


def hindcast(history: DataFrame, observed: DataFrame, *, keys: Sequence[str] = ("site_id",),
             target: str = "target_ts", value: str = "ap", threshold: float = 15) -> DataFrame:
    """Forecasts beside the observed value on their target day and the event label.

    ``observed`` holds ``keys, date, value``; a negative or missing value counts
    as unobserved.
    """
    obs = observed.select(*keys, F.col("date").alias("_day"),
                          F.when(F.col(value) >= 0, F.col(value).cast("double")).alias("observed_ap"))
    out = history.withColumn("_day", utc_date(target)).join(obs, [*keys, "_day"], "left").drop("_day")
    label = F.when(F.col("observed_ap").isNotNull(), (F.col("observed_ap") >= threshold).cast("int"))
    return out.withColumn("label", label)
