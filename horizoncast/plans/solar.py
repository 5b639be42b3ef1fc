"""Solar-wind features from the hourly archive and from live minute feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast import presets
from horizoncast.functions import coupling_terms, dynamic_pressure, parse_utc, utc_date
from horizoncast.operators.clean import drop_incomplete, latest_per_key, sentinels_to_null
from horizoncast.operators.quality import between, exists, not_null, validate_suite
from horizoncast.operators.timeseries import (forward_fill, lag_features, resample_daily,
                                              rolling)
from horizoncast.plans.index import TableResult
from horizoncast.sources.payloads import read_header_array_json, zip_column_arrays
from horizoncast.sources.tables import FeatureTable, read_feature_table, write_feature_table

_DOCS = {
    "vsw": "Daily mean solar-wind speed, km/s", "bz": "Daily mean Bz (GSM), nT",
    "density": "Daily mean proton density, per cm3", "pressure": "Daily mean dynamic pressure, nPa",
    "bz_3d_mean": "Mean Bz over this and the 2 previous days",
    "bz_7d_min": "Least Bz over this and the 6 previous days",
    "vsw_3d_mean": "Mean speed over this and the 2 previous days",
    "pressure_3d_max": "Greatest pressure over this and the 2 previous days",
    "vbz": "Speed times Bz", "vbz_neg": "Speed times Bz when Bz is southward (negative), else 0",
}


def _doc(c: str) -> str:
    if "_lag" in c:
        base, k = c.split("_lag")
        return f"{_DOCS[base]}, {k} row(s) earlier"
    return _DOCS[c]


SOLAR_DAILY = FeatureTable(
    name="solar_daily", version=2, keys=("probe_id", "date"), time="date",
    description="Daily solar-wind features per probe: means, lags, rolling statistics, coupling.",
    columns=(("probe_id", "bigint", "Spacecraft probe id"), ("date", "date", "UTC day"))
    + tuple((c, "float", _doc(c)) for c in presets.SOLAR_MEASURES),
)

SOLAR_SUITE = ([exists(c) for c in ["date", *presets.SOLAR_MEASURES]] + [not_null("date")]
               + [between(c, lo, hi) for c, lo, hi in presets.SOLAR_RULES])


def hourly_readings(archive: DataFrame) -> DataFrame:
    """Clean hourly readings: one per (probe, hour), fill codes and NaN as null.

    Repeated hours keep the row of the latest request, then the larger request id.
    """
    rows = sentinels_to_null(zip_column_arrays(archive), presets.SOLAR_BASE)
    best = latest_per_key(rows, ["probe_id", "ts"], ["requested_at", "request_id"],
                          columns=["requested_at", "request_id", *presets.SOLAR_BASE])
    return best.select("probe_id", "ts", *presets.SOLAR_BASE)


def clean_hourly_archive(archive: DataFrame) -> DataFrame:
    """Hourly readings filled forward per probe, then averaged per UTC day."""
    filled = forward_fill(hourly_readings(archive), presets.SOLAR_BASE, keys=["probe_id"], time="ts")
    return resample_daily(filled, presets.SOLAR_BASE, keys=["probe_id"], time="ts")


def daily_solar(archive: DataFrame) -> DataFrame:
    """Daily means of the hourly readings, without filling."""
    return resample_daily(hourly_readings(archive), presets.SOLAR_BASE, keys=["probe_id"], time="ts")


def add_solar_features(daily: DataFrame, *, keys=("probe_id",), time: str = "date") -> DataFrame:
    """Nine lags, four full-window rolling statistics and two coupling products."""
    keys = list(keys)
    out = lag_features(daily, presets.SOLAR_LAGGED, (1, 2, 3), keys=keys, time=time, name="{c}_lag{k}")
    out = rolling(out, "bz", 3, "mean", keys=keys, time=time, name="bz_3d_mean")
    out = rolling(out, "bz", 7, "min", keys=keys, time=time, name="bz_7d_min")
    out = rolling(out, "vsw", 3, "mean", keys=keys, time=time, name="vsw_3d_mean")
    out = rolling(out, "pressure", 3, "max", keys=keys, time=time, name="pressure_3d_max")
    vbz, vbz_neg = coupling_terms("vsw", "bz")
    return out.withColumns({"vbz": vbz, "vbz_neg": vbz_neg})


def solar_features(daily: DataFrame, *, keys=("probe_id",), time: str = "date") -> DataFrame:
    """Solar feature rows as float, rows with any missing value dropped."""
    out = add_solar_features(daily, keys=keys, time=time)
    out = out.select(*keys, time, *[F.col(c).cast("float").alias(c) for c in presets.SOLAR_MEASURES])
    return drop_incomplete(out, presets.SOLAR_MEASURES)


def solar_backfill(spark: SparkSession, archive: DataFrame, root: str) -> TableResult:
    """Build and write ``solar_daily`` v2 with its 25-rule report."""
    path = write_feature_table(solar_features(clean_hourly_archive(archive)), SOLAR_DAILY, root)
    table = read_feature_table(spark, SOLAR_DAILY, root)
    return TableResult(table, validate_suite(table, SOLAR_SUITE, table_name="solar_daily"), path)


def newest_feed_rows(docs: DataFrame) -> DataFrame:
    """Rows of each probe's newest plasma and newest mag document."""
    newest = latest_per_key(docs.select("probe_id", "kind", "fetched_at", "doc_id"),
                            ["probe_id", "kind"], ["fetched_at", "doc_id"]).select("doc_id")
    return read_header_array_json(docs.join(newest, "doc_id", "left_semi"))


def joined_feeds(docs: DataFrame) -> DataFrame:
    """Plasma and magnetic rows of the newest documents, inner-joined on time tag."""
    rows = newest_feed_rows(docs)
    def cell(name):
        return F.col("cells").getItem(name)

    plasma = rows.where(F.col("kind") == "plasma").select(
        "probe_id", cell("time_tag").alias("time_tag"),
        *[cell(c).try_cast("double").alias(c) for c in ("density", "speed", "temperature")])
    mag = rows.where(F.col("kind") == "mag").select(
        "probe_id", cell("time_tag").alias("time_tag"), cell("bz_gsm").try_cast("double").alias("bz_gsm"))
    joined = plasma.join(mag, ["probe_id", "time_tag"], "inner")
    return joined.select("probe_id", parse_utc("time_tag").alias("ts"),
                         "density", "speed", "temperature", "bz_gsm")


def live_solar_clean(docs: DataFrame) -> DataFrame:
    """Clean minute readings of the live feed, with dynamic pressure.

    Values are filled forward per probe, rows still holding a null are dropped
    (so leading null temperatures drop rows), and only then is temperature removed.
    """
    cols = ["density", "speed", "temperature", "bz_gsm"]
    filled = forward_fill(joined_feeds(docs), cols, keys=["probe_id"], time="ts", bucket_days=1)
    complete = filled.dropna(subset=cols)
    out = complete.select("probe_id", "ts", F.col("density").cast("float").alias("density"),
                          F.col("speed").cast("float").alias("vsw"),
                          F.col("bz_gsm").cast("float").alias("bz"))
    return out.withColumn("pressure", dynamic_pressure("density", "vsw"))


def live_solar_serving(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each probe's solar feature row for its newest reading day, and the errors.

    Returns ``(rows, errors)``; a probe whose run date has no complete feature
    row is listed in ``errors`` instead.
    """
    readings = live_solar_clean(docs)
    daily = resample_daily(readings, presets.SOLAR_BASE, keys=["probe_id"], time="ts")
    feats = solar_features(daily)
    run = readings.groupBy("probe_id").agg(utc_date(F.max("ts")).alias("date"))
    rows = feats.join(run, ["probe_id", "date"], "inner")
    errors = (run.join(rows.select("probe_id"), "probe_id", "left_anti")
              .withColumn("reason", F.lit("no complete solar row for the run date")))
    return rows, errors
