"""Daily geomagnetic index table: backfill from archive rows, refresh from nowcasts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from horizoncast import presets
from horizoncast.operators.clean import (drop_incomplete, filter_complete, latest_per_key,
                                         normalize_columns)
from horizoncast.operators.quality import between, validate_suite
from horizoncast.sources.index_text import nowcast_days
from horizoncast.sources.tables import FeatureTable, read_feature_table, upsert, write_feature_table

_KP_DOC = "Kp index of the {i}th three-hour UTC slot (0 to 9, thirds)"
_AP_DOC = "ap index of the {i}th three-hour UTC slot (0 to 400)"

INDEX_DAILY = FeatureTable(
    name="index_daily", version=1, keys=("site_id", "date"), time="date",
    description="Daily geomagnetic indices per station: eight Kp and ap slots and the daily Ap.",
    columns=(("site_id", "bigint", "Station or composite series id"),
             ("date", "date", "UTC day of the readings"))
    + tuple((f"kp{i}", "float", _KP_DOC.format(i=i)) for i in range(1, 9))
    + tuple((f"ap{i}", "float", _AP_DOC.format(i=i)) for i in range(1, 9))
    + (("ap", "float", "Daily equivalent amplitude Ap (0 to 400)"),),
)

INDEX_RULES = [between(c, lo, hi) for c, lo, hi in presets.INDEX_RULES]

_SELECT = ["site_id", "date", *presets.INDEX_MEASURES]


def as_float(df: DataFrame, columns: Sequence[str] = presets.INDEX_MEASURES) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("float") for c in columns})


def index_days(records: DataFrame) -> DataFrame:
    """Dated index rows with provenance: impossible dates dropped, repeats kept."""
    return normalize_columns(records, keys=("site_id", "file_id", "landed_at"))


def latest_index_days(records: DataFrame, *, complete_only: bool = False) -> DataFrame:
    """One row per (site, date): the latest delivery wins, then the larger file id."""
    days = index_days(records)
    if complete_only:
        days = drop_incomplete(days, presets.INDEX_MEASURES)
    return latest_per_key(days, ["site_id", "date"], ["landed_at", "file_id"],
                          columns=["landed_at", "file_id", *presets.INDEX_MEASURES])


def index_daily_rows(records: DataFrame) -> DataFrame:
    """Rows of the daily index table built from archive rows.

    Rows with a null or NaN index are dropped (-1 stays), then the latest
    delivery of each (site, date) wins.
    """
    return as_float(latest_index_days(records, complete_only=True).select(*_SELECT))


class TableResult(NamedTuple):
    table: DataFrame
    report: DataFrame
    path: str


def index_backfill(spark: SparkSession, records: DataFrame, root: str) -> TableResult:
    """Build and write ``index_daily`` v1; the range-rule report never blocks the write."""
    path = write_feature_table(index_daily_rows(records), INDEX_DAILY, root)
    table = read_feature_table(spark, INDEX_DAILY, root)
    report = validate_suite(table, INDEX_RULES, table_name="index_daily")
    return TableResult(table, report, path)


def newest_files(lines: DataFrame, *, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Each key's newest landed file: latest ``landed_at``, then larger ``file_id``."""
    return latest_per_key(lines.select(*keys, "landed_at", "file_id"), list(keys), ["landed_at", "file_id"])


def recent_file_days(lines: DataFrame, n: int = 7) -> DataFrame:
    """The ``n`` latest dates of each file, one row per date (later line wins)."""
    days = nowcast_days(lines)
    per_date = latest_per_key(days, ["file_id", "date"], ["line_no"],
                              columns=["line_no", "site_id", "landed_at", *presets.INDEX_MEASURES])
    w = Window.partitionBy("file_id").orderBy(F.col("date").desc())
    return per_date.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def latest_complete_days(lines: DataFrame, n: int = 7) -> tuple[DataFrame, DataFrame]:
    """Complete days among the ``n`` latest of each site's newest nowcast file.

    Returns ``(days, errors)``: days as ``site_id, date`` and 17 float indices
    (possibly fewer than ``n`` per site); ``errors`` lists sites left with none.
    """
    # One id per site: broadcast, so that the text of all other files is never shuffled.
    newest = F.broadcast(newest_files(lines).select("file_id"))
    mine = lines.join(newest, "file_id", "left_semi")
    recent = recent_file_days(mine, n)
    days = as_float(filter_complete(recent).select(*_SELECT))
    errors = (lines.select("site_id").distinct().join(days.select("site_id").distinct(), "site_id",
                                                       "left_anti")
              .withColumn("reason", F.lit("newest nowcast file has no complete day")))
    return days, errors


class RefreshResult(NamedTuple):
    table: DataFrame
    batch: DataFrame
    report: DataFrame
    errors: DataFrame


def index_refresh(spark: SparkSession, lines: DataFrame, root: str, run_date=None) -> RefreshResult:
    """Upsert each site's latest complete nowcast days into ``index_daily``.

    ``run_date`` (an argument, never the clock) limits the nowcast files to those
    landed on or before that day.  Only the touched months are rewritten.
    """
    if run_date is not None:
        lines = lines.where(F.col("landed_at") < F.date_add(F.lit(run_date).cast("date"), 1))
    batch, errors = latest_complete_days(lines)
    batch = batch.persist()
    report = validate_suite(batch, INDEX_RULES, table_name="index_daily")
    upsert(spark, INDEX_DAILY, root, batch)
    batch.unpersist()
    return RefreshResult(read_feature_table(spark, INDEX_DAILY, root), batch, report, errors)


def nowcast_days_of(lines: DataFrame) -> DataFrame:
    """Dated nowcast rows of every data line, with file provenance."""
    return nowcast_days(lines)


def nowcast_batch(lines: DataFrame) -> DataFrame:
    """Complete nowcast days of all given lines, one per (site, date).

    The latest delivery wins, then the larger file id, then the later line.
    """
    days = filter_complete(nowcast_days(lines))
    best = latest_per_key(days, ["site_id", "date"], ["landed_at", "file_id", "line_no"],
                          columns=["landed_at", "file_id", "line_no", *presets.INDEX_MEASURES])
    return best


def upsert_nowcast(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Insert or replace complete nowcast days into ``index_daily``; idempotent."""
    batch = as_float(nowcast_batch(lines).select(*_SELECT))
    upsert(spark, INDEX_DAILY, root, batch)
    return read_feature_table(spark, INDEX_DAILY, root)
