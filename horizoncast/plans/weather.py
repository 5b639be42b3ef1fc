"""Daily weather table: backfill from interval-array responses, daily refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast import presets
from horizoncast.functions import utc_date
from horizoncast.operators.clean import latest_per_key
from horizoncast.operators.quality import between, validate_suite
from horizoncast.plans.index import RefreshResult, TableResult
from horizoncast.sources.payloads import expand_interval_series
from horizoncast.sources.tables import FeatureTable, read_feature_table, upsert, write_feature_table

WEATHER_DAILY = FeatureTable(
    name="weather_daily", version=1, keys=("site_id", "date"), time="date",
    description="Daily weather per sky site: cloud cover, precipitation and sunshine.",
    columns=(("site_id", "bigint", "Sky site id"),
             ("date", "date", "UTC day"),
             ("cloud_cover_mean", "float", "Mean cloud cover over the day, percent"),
             ("precipitation_sum", "float", "Total precipitation over the day, mm"),
             ("sunshine_duration", "float", "Sunshine duration over the day, seconds")),
)

WEATHER_RULES = [between(c, lo, hi) for c, lo, hi in presets.WEATHER_RULES]
_COLS = ["site_id", "date", *presets.WEATHER_MEASURES]


def weather_steps(payloads: DataFrame) -> DataFrame:
    """Expanded daily steps of every response, incomplete steps dropped."""
    return expand_interval_series(payloads).withColumn("date", utc_date("ts"))


def weather_daily_rows(payloads: DataFrame) -> DataFrame:
    """One row per (site, date): the latest response wins, then the larger payload id."""
    steps = weather_steps(payloads)
    best = latest_per_key(steps, ["site_id", "date"], ["fetched_at", "payload_id"],
                          columns=["fetched_at", "payload_id", *presets.WEATHER_MEASURES])
    return best.select(*_COLS)


def weather_backfill(spark: SparkSession, payloads: DataFrame, root: str) -> TableResult:
    """Build and write ``weather_daily`` v1 with its range-rule report."""
    path = write_feature_table(weather_daily_rows(payloads), WEATHER_DAILY, root)
    table = read_feature_table(spark, WEATHER_DAILY, root)
    return TableResult(table, validate_suite(table, WEATHER_RULES, table_name="weather_daily"), path)


def newest_payloads(payloads: DataFrame) -> DataFrame:
    """Each site's newest response id: latest ``fetched_at``, then larger ``payload_id``."""
    return latest_per_key(payloads.select("site_id", "fetched_at", "payload_id"),
                          ["site_id"], ["fetched_at", "payload_id"]).select("payload_id")


def weather_refresh(spark: SparkSession, payloads: DataFrame, root: str, run_date=None) -> RefreshResult:
    """Apply each sky site's newest response onto ``weather_daily``.

    Stored days of the same (site, date) are replaced, never duplicated.  With
    ``run_date`` only responses fetched up to that day are considered.
    """
    if run_date is not None:
        payloads = payloads.where(F.col("fetched_at") < F.date_add(F.lit(run_date).cast("date"), 1))
    newest = payloads.join(newest_payloads(payloads), "payload_id", "left_semi")
    batch = weather_daily_rows(newest).persist()
    report = validate_suite(batch, WEATHER_RULES, table_name="weather_daily")
    upsert(spark, WEATHER_DAILY, root, batch)
    batch.unpersist()
    empty = spark.createDataFrame([], "site_id bigint, reason string")
    return RefreshResult(read_feature_table(spark, WEATHER_DAILY, root), batch, report, empty)


def site_weather(weather_daily: DataFrame, site_id: int = presets.WEATHER_SITE_ID) -> DataFrame:
    """The daily weather of one site, without its key: at most one row per date."""
    return weather_daily.where(F.col("site_id") == site_id).drop("site_id")
