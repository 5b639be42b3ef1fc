"""Batch jobs over a folder of landed input tables, one function per result.

Each job takes ``(spark, source)``, where ``source`` is a folder holding the
input tables as ``<name>.parquet``, reads only what it needs and returns a
DataFrame.  Jobs that maintain feature tables write them under the shared
working folder of the session (``spark.checkpoint.dir``), keyed by ``source``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast import presets
from horizoncast import functions as fx
from horizoncast.operators import clean, joins, metrics, quality, splits, timeseries
from horizoncast.plans import index as index_plan
from horizoncast.plans import models, replay, reports
from horizoncast.plans import solar as solar_plan
from horizoncast.plans import training as training_plan
from horizoncast.plans import weather as weather_plan
from horizoncast.plans import forecast as forecast_plan
from horizoncast.session import read_table, run_dir, warehouse, write_report
from horizoncast.sources import index_csv, payloads
from horizoncast.sources.index_text import read_index_text as parse_index_text
from horizoncast.sources.tables import read_feature_table, snapshot_manifest, write_feature_table
from horizoncast.streaming.solar import ingest_solar_documents

SITE = ["site_id"]


def _tz(spark: SparkSession) -> None:
    # Day boundaries and exported timestamps are UTC regardless of the host.
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _report(spark: SparkSession, source: str, name: str, df: DataFrame) -> None:
    """Keep what a job reports beside its rows in ``<tables>/reports/<name>``."""
    write_report(df, warehouse(spark, source), name)


def _until(df: DataFrame, arrived: str, run_date: str | None) -> DataFrame:
    """Rows that had arrived by the end of the run date; all rows without one."""
    return df if run_date is None else df.where(F.col(arrived) < F.date_add(F.lit(run_date).cast("date"), 1))


def _records(spark, source):
    _tz(spark)
    return read_table(spark, source, "index_records")


def _index_daily(spark, source) -> DataFrame:
    return index_plan.index_daily_rows(_records(spark, source))


def _weather_daily(spark, source) -> DataFrame:
    _tz(spark)
    return weather_plan.weather_daily_rows(read_table(spark, source, "weather_payloads"))


def _archive(spark, source):
    _tz(spark)
    return read_table(spark, source, "wind_archive")


def _docs(spark, source):
    _tz(spark)
    return read_table(spark, source, "wind_feed_docs")


def _lines(spark, source):
    _tz(spark)
    return read_table(spark, source, "index_lines")


# ---------------------------------------------------------------- cleaning

def normalize_columns(spark: SparkSession, source: str) -> DataFrame:
    """Raw index rows in the daily layout (site, date, 17 indices as stored)."""
    return clean.normalize_columns(_records(spark, source))


def cast_measures(spark: SparkSession, source: str) -> DataFrame:
    """The daily layout with every measure as single-precision float."""
    return clean.cast_measures(clean.normalize_columns(_records(spark, source)), presets.INDEX_MEASURES)


def drop_incomplete(spark: SparkSession, source: str) -> DataFrame:
    """Daily-layout rows without a null or NaN index."""
    return clean.drop_incomplete(clean.normalize_columns(_records(spark, source)), presets.INDEX_MEASURES)


def filter_complete(spark: SparkSession, source: str) -> DataFrame:
    """Daily-layout rows whose 17 indices are all present and non-negative."""
    return clean.filter_complete(clean.normalize_columns(_records(spark, source)))


def zip_column_arrays(spark: SparkSession, source: str) -> DataFrame:
    """Hourly rows of successful archive responses, fill codes kept."""
    return payloads.zip_column_arrays(_archive(spark, source)).select(
        "request_id", "ts", "probe_id", "requested_at", *presets.SOLAR_BASE)


def sentinels_to_null(spark: SparkSession, source: str) -> DataFrame:
    """Hourly archive rows with fill codes and NaN as null."""
    rows = payloads.zip_column_arrays(_archive(spark, source))
    return clean.sentinels_to_null(rows, presets.SOLAR_BASE).select(
        "request_id", "ts", "probe_id", *presets.SOLAR_BASE)


def lookup_day(spark: SparkSession, source: str, day: str = "2025-12-31") -> DataFrame:
    """The 17 indices of one day for every site; sites lacking it are reported."""
    days = index_plan.as_float(index_plan.latest_index_days(_records(spark, source)))
    rows, missing = clean.lookup_day(days.select("site_id", "date", *presets.INDEX_MEASURES), day)
    _report(spark, source, "lookup_day_missing", missing)
    return rows


def lookup_day_report(spark: SparkSession, source: str, day: str = "2025-12-31") -> DataFrame:
    """Sites of the archive without a row for the given day, with a reason."""
    days = index_plan.latest_index_days(_records(spark, source))
    return clean.lookup_day(days.select("site_id", "date"), day)[1]


def slice_time_range(spark: SparkSession, source: str, start: str = "2025-12-01",
                     end: str = "2026-01-01") -> DataFrame:
    """Daily index rows in a half-open date range."""
    return clean.slice_time_range(_index_daily(spark, source), start, end, time="date")


# ----------------------------------------------------------------- quality

def expect_columns(spark: SparkSession, source: str) -> DataFrame:
    """Required columns of the archive rows and of the solar table, present or not."""
    records = _records(spark, source)
    solar = solar_plan.solar_features(solar_plan.clean_hourly_archive(_archive(spark, source)))
    required = {"index_records": ["yyyy", "mm", "dd", *presets.INDEX_MEASURES],
                "solar_daily": presets.SOLAR_MEASURES}
    return quality.expect_columns(spark, {"index_records": records.columns, "solar_daily": solar.columns},
                                  required)


def expect_between(spark: SparkSession, source: str) -> DataFrame:
    """Range rules on the raw index rows and the expanded weather steps."""
    idx = quality.validate_suite(_records(spark, source), index_plan.INDEX_RULES, table_name="index_records")
    steps = payloads.expand_interval_series(read_table(spark, source, "weather_payloads"))
    wx = quality.validate_suite(steps, weather_plan.WEATHER_RULES, table_name="expand_interval_series")
    return idx.unionByName(wx).select("table_name", "column_name", "min_value", "max_value", "n_rows",
                                      F.col("n_null").alias("n_missing"), "n_unexpected", "success")


def expect_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Rows whose event date is missing (impossible or absent parts)."""
    dated = _records(spark, source).select(fx.date_from_parts("yyyy", "mm", "dd").alias("date"))
    return (quality.validate_suite(dated, [quality.not_null("date")], table_name="index_records")
            .select("column_name", "n_rows", F.col("n_unexpected").alias("n_null"), "success"))


def validate_suite(spark: SparkSession, source: str) -> DataFrame:
    """All rules of the three feature tables, one row per rule."""
    idx = quality.validate_suite(_index_daily(spark, source), index_plan.INDEX_RULES, table_name="index_daily")
    wx = quality.validate_suite(_weather_daily(spark, source), weather_plan.WEATHER_RULES,
                                table_name="weather_daily")
    sol = quality.validate_suite(solar_plan.solar_features(solar_plan.clean_hourly_archive(
        _archive(spark, source))), solar_plan.SOLAR_SUITE, table_name="solar_daily")
    cols = ["table_name", "rule", "column_name", "n_rows", "n_null", "n_unexpected", "success"]
    return idx.select(*cols).unionByName(wx.select(*cols)).unionByName(sol.select(*cols))


def expect_row_count(spark: SparkSession, source: str) -> DataFrame:
    """Series with fewer than seven rows in their serving look-back slice."""
    sites = read_table(spark, source, "sites").where(F.col("kind").isin("observatory", "planetary"))
    return quality.expect_row_count(sites, _index_daily(spark, source), keys=SITE)


def profile_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Per series: first and last day, day count, incomplete, gap and rejected counts."""
    records = _records(spark, source)
    rejected = (records.groupBy("site_id").agg(
        F.count_if(fx.date_from_parts("yyyy", "mm", "dd").isNull()).alias("n_rejected")))
    days = index_plan.latest_index_days(records)
    prof = days.groupBy("site_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(~clean.complete_flag()).alias("n_incomplete"))
    prof = prof.withColumn("n_gap_days", (F.datediff("last_date", "first_date") + 1 - F.col("n_days"))
                           .cast("bigint"))
    out = rejected.join(prof, "site_id", "left")
    return out.select("site_id", "first_date", "last_date",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("n_days", "n_incomplete", "n_gap_days")],
                      F.col("n_rejected").cast("bigint"))


def find_missing_days(spark: SparkSession, source: str) -> DataFrame:
    """Calendar days missing inside each daily index series."""
    return timeseries.find_missing_days(clean.normalize_columns(_records(spark, source)), keys=SITE)


def date_from_parts(spark: SparkSession, source: str) -> DataFrame:
    """Each distinct (year, month, day) of the archive with its date, if real."""
    parts = _records(spark, source).select("yyyy", "mm", "dd").distinct()
    return parts.withColumn("date", fx.date_from_parts("yyyy", "mm", "dd")).withColumn(
        "valid", F.col("date").isNotNull())


# ------------------------------------------------------------ daily series

def order_series(spark: SparkSession, source: str) -> DataFrame:
    """Row numbers from zero per series in date order."""
    return timeseries.order_series(_index_daily(spark, source), keys=SITE, time="date").select(
        "site_id", "date", "row_index")


def last_n(spark: SparkSession, source: str, n: int = 7) -> DataFrame:
    """The latest seven daily rows of every series."""
    return timeseries.last_n(_index_daily(spark, source), n, keys=SITE, time="date")


def trim_unlabeled_tail(spark: SparkSession, source: str) -> DataFrame:
    """Daily rows except each series' last five."""
    return timeseries.trim_unlabeled_tail(_index_daily(spark, source), keys=SITE)


def lag_features(spark: SparkSession, source: str) -> DataFrame:
    """Daily ap one, two and three rows back."""
    df = _index_daily(spark, source).select("site_id", "date", "ap")
    return timeseries.lag_features(df, ["ap"], keys=SITE, time="date")


def calendar_lag_features(spark: SparkSession, source: str) -> DataFrame:
    """Daily ap exactly one, two and three calendar days back."""
    df = _index_daily(spark, source).select("site_id", "date", "ap")
    return timeseries.calendar_lag_features(df, ["ap"], keys=SITE, time="date")


def horizon_labels(spark: SparkSession, source: str) -> DataFrame:
    """Storm labels for horizons one to five, one row per day and horizon."""
    df = timeseries.horizon_labels(_index_daily(spark, source).select("site_id", "date", "ap"), keys=SITE)
    return timeseries.labels_long(df, keys=SITE)


def split_by_cutoff(spark: SparkSession, source: str, cutoff: str = "2025-05-01") -> DataFrame:
    """Train before the cutoff day, test from it on."""
    return splits.split_by_cutoff(_index_daily(spark, source).select("site_id", "date"), cutoff)


def split_by_ratio(spark: SparkSession, source: str) -> DataFrame:
    """The first 80 percent of each series' days train."""
    return splits.split_by_ratio(_index_daily(spark, source).select("site_id", "date"), keys=SITE)


def check_split(spark: SparkSession, source: str) -> DataFrame:
    """Per series: train and test sizes and whether train precedes test."""
    return splits.check_split(split_by_ratio(spark, source), keys=SITE, strict=True)


def slot_summary(spark: SparkSession, source: str) -> DataFrame:
    """Row-wise mean and maximum of the eight Kp slots per (site, day)."""
    days = index_plan.latest_index_days(_records(spark, source))
    return days.select("site_id", "date", fx.row_mean(presets.KP_SLOTS).alias("kp_mean"),
                       fx.row_max(presets.KP_SLOTS).alias("kp_max"))


def geomagnetic_features(spark: SparkSession, source: str) -> DataFrame:
    """Kp summaries and their lags per series, warm-up rows kept."""
    out = training_plan.geomagnetic_features(_index_daily(spark, source))
    return out.select("site_id", "date", "kp_mean", "kp_max", *presets.GEOMAGNETIC_LAGS)


def horizon_dates(spark: SparkSession, source: str) -> DataFrame:
    """Target days of horizons one to five and the look-back start per series."""
    as_of = _index_daily(spark, source).groupBy("site_id").agg(F.max("date").alias("as_of"))
    out = as_of.select("site_id", F.explode(F.sequence(F.lit(1), F.lit(max(presets.HORIZONS))))
                       .alias("horizon_days"), "as_of")
    out = out.withColumn("target_date", F.date_add("as_of", F.col("horizon_days")))
    out = out.withColumn("target_ts", fx.utc_midnight("target_date"))
    return out.select("site_id", "horizon_days", "as_of", "target_date", "target_ts",
                      F.unix_millis("target_ts").alias("target_ms"),
                      F.date_sub("as_of", presets.SERVING_LOOKBACK_DAYS).alias("lookback_start"))


# -------------------------------------------------------------- solar wind

def forward_fill(spark: SparkSession, source: str) -> DataFrame:
    """Hourly readings with each measure carried forward per probe."""
    readings = solar_plan.hourly_readings(_archive(spark, source))
    return timeseries.forward_fill(readings, presets.SOLAR_BASE, keys=["probe_id"], time="ts")


def resample_daily(spark: SparkSession, source: str) -> DataFrame:
    """Daily means of hourly readings per probe on a complete calendar."""
    return solar_plan.daily_solar(_archive(spark, source))


def clean_hourly_archive(spark: SparkSession, source: str) -> DataFrame:
    """Filled hourly readings averaged per probe and UTC day."""
    return solar_plan.clean_hourly_archive(_archive(spark, source))


def rolling_mean(spark: SparkSession, source: str) -> DataFrame:
    """Full-window three-day means of Bz and speed."""
    daily = solar_plan.daily_solar(_archive(spark, source))
    out = timeseries.rolling(daily, "bz", 3, "mean", keys=["probe_id"], time="date", name="bz_3d_mean")
    out = timeseries.rolling(out, "vsw", 3, "mean", keys=["probe_id"], time="date", name="vsw_3d_mean")
    return out.select("probe_id", "date", "bz_3d_mean", "vsw_3d_mean")


def rolling_extrema(spark: SparkSession, source: str) -> DataFrame:
    """Full-window seven-day Bz minimum and three-day pressure maximum."""
    daily = solar_plan.daily_solar(_archive(spark, source))
    out = timeseries.rolling(daily, "bz", 7, "min", keys=["probe_id"], time="date", name="bz_7d_min")
    out = timeseries.rolling(out, "pressure", 3, "max", keys=["probe_id"], time="date",
                             name="pressure_3d_max")
    return out.select("probe_id", "date", "bz_7d_min", "pressure_3d_max")


def coupling_terms(spark: SparkSession, source: str) -> DataFrame:
    """Speed times Bz and its southward part per daily probe row."""
    daily = solar_plan.daily_solar(_archive(spark, source))
    vbz, vbz_neg = fx.coupling_terms("vsw", "bz")
    return daily.select("probe_id", "date", vbz.alias("vbz"), vbz_neg.alias("vbz_neg"))


def solar_features(spark: SparkSession, source: str) -> DataFrame:
    """Complete daily solar feature rows per probe."""
    return solar_plan.solar_features(solar_plan.clean_hourly_archive(_archive(spark, source)))


def read_header_array_json(spark: SparkSession, source: str) -> DataFrame:
    """Feed documents as one row per data element with a header-keyed map."""
    return payloads.read_header_array_json(_docs(spark, source)).select(
        "doc_id", "row_no", "probe_id", "kind", "cells")


def normalize_time(spark: SparkSession, source: str) -> DataFrame:
    """Feed time tags as UTC instants, days, ISO day text and epoch milliseconds."""
    rows = payloads.read_header_array_json(_docs(spark, source))
    out = rows.select("doc_id", "row_no", F.col("cells").getItem("time_tag").alias("time_tag"))
    out = out.withColumn("ts", fx.parse_utc("time_tag")).withColumn("day", fx.utc_date("ts"))
    return out.select("doc_id", "row_no", "time_tag", "ts", "day",
                      F.date_format("day", "yyyy-MM-dd").alias("day_text"),
                      F.unix_millis("ts").alias("epoch_ms"))


def join_feeds(spark: SparkSession, source: str) -> DataFrame:
    """Newest plasma and magnetic rows per probe, joined on the exact time tag."""
    return solar_plan.joined_feeds(_docs(spark, source))


def dynamic_pressure(spark: SparkSession, source: str) -> DataFrame:
    """Dynamic pressure per joined feed reading."""
    rows = solar_plan.joined_feeds(_docs(spark, source))
    return rows.select("probe_id", "ts", "density", "speed",
                       fx.dynamic_pressure("density", "speed").alias("pressure"))


def live_solar_clean(spark: SparkSession, source: str) -> DataFrame:
    """Clean live minute readings with dynamic pressure."""
    return solar_plan.live_solar_clean(_docs(spark, source))


def live_solar_serving(spark: SparkSession, source: str) -> DataFrame:
    """Each probe's solar feature row for its newest reading day."""
    rows, errors = solar_plan.live_solar_serving(_docs(spark, source))
    _report(spark, source, "live_solar_serving_errors", errors)
    return rows


def solar_feed_history(spark: SparkSession, source: str) -> DataFrame:
    """All minute readings of the live feeds: the landed documents as a stream, folded into a lasting table."""
    _tz(spark)
    root = f"{warehouse(spark, source)}/solar_feed_history"
    # A pattern, since a stream reads folders or patterns and the table may be a single file.
    return ingest_solar_documents(spark, f"{source.rstrip('/')}/wind_feed_docs.parquet*", root, f"{root}/checkpoint")


# ----------------------------------------------------------------- weather

def expand_interval_series(spark: SparkSession, source: str) -> DataFrame:
    """Weather responses as one row per complete time step."""
    _tz(spark)
    return payloads.expand_interval_series(read_table(spark, source, "weather_payloads")).select(
        "payload_id", "ts", "site_id", "fetched_at", *presets.WEATHER_MEASURES)


# ------------------------------------------------------------------- joins

def feature_view(spark: SparkSession, source: str) -> DataFrame:
    """Daily index rows with the designated sky site's weather, every index day kept."""
    return training_plan.index_weather_view(_index_daily(spark, source), _weather_daily(spark, source))


def align_to_spine(spark: SparkSession, source: str) -> DataFrame:
    """Reference weather rows inside each index series' date span."""
    wx = weather_plan.site_weather(_weather_daily(spark, source))
    return joins.align_to_spine(wx, _index_daily(spark, source).select("site_id", "date"), keys=SITE).select(
        "site_id", "date", *presets.WEATHER_MEASURES)


def point_in_time_join(spark: SparkSession, source: str) -> DataFrame:
    """For each forecast, the newest complete index day its site had delivered."""
    _tz(spark)
    fc = read_table(spark, source, "forecasts").select("forecast_id", "site_id", "written_at")
    days = clean.filter_complete(index_plan.nowcast_days_of(_lines(spark, source)))
    per_file = clean.latest_per_key(days, ["file_id"], ["date", "line_no"],
                                    columns=["date", "line_no", "site_id", "landed_at", "ap"])
    right = per_file.select("site_id", "landed_at", "file_id", F.col("landed_at").alias("known_landed_at"),
                            F.col("date").alias("known_date"), F.col("ap").alias("known_ap"))
    return joins.point_in_time_join(fc, right, keys=SITE, left_time="written_at", right_time="landed_at",
                                    right_cols=["known_landed_at", "known_date", "known_ap"],
                                    tiebreak=["file_id"])


def normalize_intensity(spark: SparkSession, source: str) -> DataFrame:
    """Air-station values scaled by the global maximum into map intensities."""
    air = read_table(spark, source, "sites").where(F.col("kind") == "air")
    vals = air.select("site_id", F.coalesce("aqi", "pm25", F.lit(50.0)).cast("double").alias("value"))
    top = vals.agg(F.max("value").alias("_m")).withColumn("_k", F.lit(1))
    out = vals.withColumn("_k", F.lit(1)).join(F.broadcast(top), "_k")
    return out.select("site_id", "value", F.when(F.col("_m") > 0, F.sqrt(F.col("value") / F.col("_m")))
                      .otherwise(F.sqrt(F.lit(0.5))).alias("intensity"))


# ------------------------------------------------------ tables and refresh

def index_backfill(spark: SparkSession, source: str) -> DataFrame:
    """Write ``index_daily`` v1 from the archive rows and return it."""
    done = index_plan.index_backfill(spark, _records(spark, source), warehouse(spark, source))
    _report(spark, source, "index_backfill_validation", done.report)
    return done.table


def weather_backfill(spark: SparkSession, source: str) -> DataFrame:
    """Write ``weather_daily`` v1 from the weather responses and return it."""
    _tz(spark)
    done = weather_plan.weather_backfill(spark, read_table(spark, source, "weather_payloads"),
                                         warehouse(spark, source))
    _report(spark, source, "weather_backfill_validation", done.report)
    return done.table


def solar_backfill(spark: SparkSession, source: str) -> DataFrame:
    """Write ``solar_daily`` v2 from the hourly archive and return it."""
    done = solar_plan.solar_backfill(spark, _archive(spark, source), warehouse(spark, source))
    _report(spark, source, "solar_backfill_validation", done.report)
    return done.table


def latest_complete_days(spark: SparkSession, source: str) -> DataFrame:
    """Complete days among the last seven of each site's newest nowcast file."""
    days, errors = index_plan.latest_complete_days(_lines(spark, source))
    _report(spark, source, "latest_complete_days_errors", errors)
    return days


def index_refresh(spark: SparkSession, source: str, run_date: str | None = None) -> DataFrame:
    """Backfill ``index_daily``, then upsert each site's newest nowcast days.

    With ``run_date``, only records and files that had landed by that day count.
    """
    root = warehouse(spark, source)
    index_plan.index_backfill(spark, _until(_records(spark, source), "landed_at", run_date), root)
    done = index_plan.index_refresh(spark, _lines(spark, source), root, run_date)
    _report(spark, source, "index_refresh_validation", done.report)
    _report(spark, source, "index_refresh_errors", done.errors)
    return done.table


def weather_refresh(spark: SparkSession, source: str, run_date: str | None = None) -> DataFrame:
    """Backfill ``weather_daily`` without each site's newest response, then apply it.

    With ``run_date``, only responses fetched by that day count.
    """
    _tz(spark)
    root = warehouse(spark, source)
    wx = _until(read_table(spark, source, "weather_payloads"), "fetched_at", run_date)
    older = wx.join(weather_plan.newest_payloads(wx), "payload_id", "left_anti")
    weather_plan.weather_backfill(spark, older, root)
    done = weather_plan.weather_refresh(spark, wx, root, run_date)
    _report(spark, source, "weather_refresh_validation", done.report)
    return done.table


def upsert_features(spark: SparkSession, source: str, since: str = "2026-01-01") -> DataFrame:
    """Backfill ``index_daily``, then upsert complete nowcast days landed since a day."""
    root = warehouse(spark, source)
    index_plan.index_backfill(spark, _records(spark, source), root)
    lines = _lines(spark, source).where(F.col("landed_at") >= F.lit(since).cast("date").cast("timestamp"))
    return index_plan.upsert_nowcast(spark, lines, root)


def read_index_text(spark: SparkSession, source: str) -> DataFrame:
    """Typed data lines of the landed nowcast text."""
    rows, rejected = parse_index_text(_lines(spark, source))
    _report(spark, source, "read_index_text_quarantine", rejected)
    return rows


def export_index_csv(spark: SparkSession, source: str) -> DataFrame:
    """Export the archive rows as CSV, then read the export back."""
    path = f"{warehouse(spark, source)}/exports/index_csv"
    index_csv.export_index_csv(_records(spark, source), path)
    return index_csv.read_index_csv(spark, path)


# --------------------------------------------------------------- training

def _view(spark, source, run_date: str | None = None) -> DataFrame:
    days = index_plan.index_daily_rows(_until(_records(spark, source), "landed_at", run_date))
    weather = weather_plan.weather_daily_rows(_until(read_table(spark, source, "weather_payloads"), "fetched_at", run_date))
    return training_plan.index_weather_view(days, weather)


def training_set(spark: SparkSession, source: str, run_date: str | None = None) -> DataFrame:
    """Write and return the training snapshot: 27 inputs, five labels, split.

    With ``run_date``, only what had landed by that day counts.
    """
    frame = training_plan.training_frame(_view(spark, source, run_date))
    return training_plan.write_training_set(spark, frame, warehouse(spark, source))


def solar_training_set(spark: SparkSession, source: str) -> DataFrame:
    """Training snapshot with daily ap lags and the probe's solar features."""
    solar = solar_plan.solar_features(solar_plan.clean_hourly_archive(_archive(spark, source)))
    view = training_plan.with_solar(_view(spark, source), solar)
    frame = training_plan.training_frame(
        view, extra_inputs=[*presets.AP_LAGS, *presets.SOLAR_MODEL_INPUTS])
    spec = training_plan.training_spec([*presets.AP_LAGS, *presets.SOLAR_MODEL_INPUTS], version=2,
                                       name="solar_training_set")
    return training_plan.write_training_set(spark, frame, warehouse(spark, source), spec)


def serving_features(spark: SparkSession, source: str) -> DataFrame:
    """Each series' newest scoring row from its full seven-day slice."""
    serving = training_plan.serving_features(_view(spark, source))
    _report(spark, source, "serving_features_skipped", serving.skipped)
    return serving.rows


def assemble_features(spark: SparkSession, source: str) -> DataFrame:
    """Ordered model inputs with their recorded types."""
    frame = training_plan.training_frame(_view(spark, source))
    return spark.createDataFrame(training_plan.assemble_signature(frame),
                                 "position int, feature string, dtype string")


def class_balance(spark: SparkSession, source: str) -> DataFrame:
    """Per horizon class counts and weights on pooled training rows."""
    frame = training_plan.training_frame(_view(spark, source)).where(F.col("split") == "train")
    return metrics.class_balance(frame, dict(zip(presets.HORIZONS, presets.LABELS)))


# --------------------------------------------------- forecasts and skill

def _forecasts(spark, source):
    _tz(spark)
    return read_table(spark, source, "forecasts")


def threshold_decision(spark: SparkSession, source: str) -> DataFrame:
    """Class decisions of stored forecasts at 0.5."""
    return _forecasts(spark, source).select("forecast_id", "probability",
                                            fx.threshold_decision("probability").alias("decision"))


def risk_category(spark: SparkSession, source: str) -> DataFrame:
    """Published risk band of every stored forecast."""
    return _forecasts(spark, source).select("forecast_id", "probability",
                                            fx.risk_band("probability").alias("band"))


def format_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Report fields: horizon label, rounded percentage and target day text."""
    return _forecasts(spark, source).select(
        "forecast_id", fx.horizon_label("horizon_days").alias("horizon_label"),
        fx.format_percent("probability").alias("percent"),
        F.date_format(fx.utc_date("target_ts"), "yyyy-MM-dd").alias("target_day"))


def upsert_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Apply stored forecasts onto the keyed history in two batches, and return it.

    The later-written half goes first, so the result shows that batch order does
    not matter; re-running applies the same rows again and changes nothing.
    """
    fc = _forecasts(spark, source)
    root = run_dir(spark, f"{warehouse(spark, source)}/upsert_predictions", "history")  # this run's rows alone
    secs = F.unix_seconds("written_at")
    lo, hi = fc.agg(F.min(secs), F.max(secs)).first()
    if lo is None:
        return forecast_plan.upsert_predictions(spark, fc, root)[0]
    late = secs >= (lo + hi) / 2
    forecast_plan.upsert_predictions(spark, fc.where(late), root)
    history, _ = forecast_plan.upsert_predictions(spark, fc.where(~late), root)
    _report(spark, source, "upsert_predictions_rejected", forecast_plan.history_batch(fc)[1])
    return history


def _hindcast(spark, source) -> DataFrame:
    history = forecast_plan.forecast_history(_forecasts(spark, source))
    return forecast_plan.hindcast_rows(history, _index_daily(spark, source))


def hindcast(spark: SparkSession, source: str) -> DataFrame:
    """Stored forecasts beside the observed daily ap and storm label."""
    return _hindcast(spark, source)


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Per horizon confusion counts of stored forecasts."""
    counts = metrics.score_counts(_hindcast(spark, source), ["horizon_days"])
    return metrics.confusion_from_counts(counts, ["horizon_days"])


def binary_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Per horizon accuracy, precision, recall and F1."""
    cm = confusion_matrix(spark, source)
    return metrics.binary_metrics(cm, ["horizon_days"])


def classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Per horizon per-class precision, recall, F1 and support with averages."""
    return metrics.classification_report(confusion_matrix(spark, source), ["horizon_days"])


def roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Per horizon exact ROC area of stored forecasts."""
    return metrics.roc_auc(_hindcast(spark, source), ["horizon_days"])


def roc_auc_binned(spark: SparkSession, source: str) -> DataFrame:
    """Per horizon ROC area from a thousand score bins."""
    return metrics.roc_auc_binned(metrics.evaluated(_hindcast(spark, source)), ["horizon_days"])


def hindcast_skill(spark: SparkSession, source: str) -> DataFrame:
    """Per horizon and model version: AUC and decision metrics."""
    return forecast_plan.skill(_hindcast(spark, source), ["horizon_days", "model_version"])


def export_predictions_json(spark: SparkSession, source: str) -> DataFrame:
    """Each site's newest run as JSON records; also written, one file per site."""
    docs = forecast_plan.newest_run_records(forecast_plan.forecast_history(_forecasts(spark, source)))
    forecast_plan.write_json_per_key(docs, "site_id", "records",
                                     f"{warehouse(spark, source)}/exports/predictions")
    return docs


def context_export(spark: SparkSession, source: str) -> DataFrame:
    """Recent geomagnetic and weather context per series; also written as JSON."""
    wx = weather_plan.site_weather(_weather_daily(spark, source))
    ctx = forecast_plan.recent_context(_index_daily(spark, source), wx)
    forecast_plan.write_json_per_key(forecast_plan.context_documents(ctx), "site_id", "document",
                                     f"{warehouse(spark, source)}/exports/context")
    return ctx


def select_model_run(spark: SparkSession, source: str) -> DataFrame:
    """Per model name: pinned version 1, the champion and the latest version."""
    return models.select_model_runs(read_table(spark, source, "model_runs"))


def storm_warning_report(spark: SparkSession, source: str) -> DataFrame:
    """Every storm of each series and how many days ahead stored forecasts warned of it."""
    return reports.storm_warnings(_index_daily(spark, source), forecast_plan.forecast_history(_forecasts(spark, source)))


def index_revision_report(spark: SparkSession, source: str) -> DataFrame:
    """What every nowcast revision changed, per site and day, beside the definitive value."""
    return reports.index_revisions(_lines(spark, source), _records(spark, source))


def forecast_reliability(spark: SparkSession, source: str) -> DataFrame:
    """Per horizon and risk band, the forecast probability against what happened."""
    return reports.forecast_reliability(_hindcast(spark, source))


def model_thresholds(spark: SparkSession, source: str) -> DataFrame:
    """The best decision threshold of every registered run, recorded by the model's path."""
    found = reports.model_thresholds(read_table(spark, source, "model_runs"), _hindcast(spark, source))
    models.record_thresholds(found, warehouse(spark, source))
    return found.drop("path")


def retire_model_runs(spark: SparkSession, source: str) -> DataFrame:
    """Which registered runs stay after retraining; the others are listed in a report, not deleted."""
    runs = reports.retirements(read_table(spark, source, "model_runs"))
    _report(spark, source, "retired_model_runs", runs.where("not keep"))
    return runs


# ------------------------------------------------------------------ models

def _storm_models(spark: SparkSession, source: str, run_date: str | None = None, params: dict | None = None) -> DataFrame:
    """Registered runs of the five horizon models for the training set as it is now.

    Models are trained when none was trained on these very rows with these settings.
    """
    root = warehouse(spark, source)
    training = training_set(spark, source, run_date)
    runs = models.model_runs(spark, root)
    known = models.fingerprint(training.select("site_id", "date", *presets.MODEL_INPUTS, *presets.LABELS, "split"))
    mine = runs.where((F.col("fingerprint") == known) & F.col("model_name").startswith("storm_h"))
    if params is not None or mine.limit(1).count() == 0:
        training_plan.check_training_rows(training)
        snapshot = snapshot_manifest(spark, training_plan.training_spec().path(root))
        version = models.train_horizon_models(spark, training, root, params=params, snapshot=snapshot).version
        return models.model_runs(spark, root).where(F.col("version") == version)
    latest = mine.agg(F.max("version")).first()[0]
    return mine.where(F.col("version") == latest)


def horizon_training(spark: SparkSession, source: str, params: dict | None = None) -> DataFrame:
    """Train, evaluate, save and register one storm classifier per horizon.

    Models that were trained on the same rows before are not trained again; ``params``
    overrides settings of the boosted trees and always trains.
    """
    return models.run_metrics(_storm_models(spark, source, params=params))


def top_feature_importance(spark: SparkSession, source: str) -> DataFrame:
    """The twenty highest-gain inputs of each horizon model for the current training set."""
    trained = models.load_models(_storm_models(spark, source))
    gains = [(h, c, g) for h, m in trained.items() for c, g in models.feature_importance(m, presets.MODEL_INPUTS)]
    return models.top_importance(spark, gains)


def daily_forecast(spark: SparkSession, source: str, run_date: str | None = None, params: dict | None = None) -> DataFrame:
    """Refresh the tables, export context, score five horizons and publish them.

    ``run_date`` bounds the landed files used, for serving and for training alike (never the
    clock); by default all landed files count.  ``params`` overrides settings of the boosted trees.
    """
    root = warehouse(spark, source)
    with ThreadPoolExecutor(1) as pool:
        # Training does not read the refreshed tables, and its many small jobs leave most cores idle.
        training = pool.submit(_storm_models, spark, source, run_date, params)
        index_daily = index_refresh(spark, source, run_date)
        weather_daily = weather_refresh(spark, source, run_date)
        wx = weather_plan.site_weather(weather_daily)
        ctx = forecast_plan.recent_context(index_daily, wx)
        forecast_plan.write_json_per_key(forecast_plan.context_documents(ctx), "site_id", "document",
                                         f"{root}/exports/context")
        serving = training_plan.serving_features(training_plan.index_weather_view(index_daily, weather_daily))
        # The rows as they were scored stay on record; all five models read them from there.
        rows = spark.read.parquet(write_report(serving.rows, root, "serving_rows"))
        _report(spark, source, "skipped_series", serving.skipped)
        runs = training.result()
    trained = models.load_models(runs)
    decided = models.with_decisions(models.score_horizons(rows, trained), models.thresholds(runs, root))
    scored = spark.read.parquet(write_report(decided, root, "scored_forecasts"))
    forecast_plan.publish_forecasts(spark, scored, root)
    return scored.select("site_id", "timestamp", "horizon_days", "probability", "band")


def _served(spark: SparkSession, source: str) -> DataFrame:
    """The rows that past daily runs served, written once for all who read them."""
    root = warehouse(spark, source)
    rows = replay.served_rows(_records(spark, source), _lines(spark, source), read_table(spark, source, "weather_payloads"),
                              keep=lambda df: spark.read.parquet(write_report(df, root, "index_versions")))
    return spark.read.parquet(write_report(rows, root, "served_rows"))


def daily_forecast_skill(spark: SparkSession, source: str, params: dict | None = None) -> DataFrame:
    """Per horizon, the skill of the forecasts that all past daily runs would have published.

    The forecasts are kept as the table ``replayed_forecasts``.
    """
    root = warehouse(spark, source)
    trained = models.load_models(_storm_models(spark, source, params=params))
    scored = models.score_horizons(_served(spark, source), trained, keys=["site_id", "date"])
    write_feature_table(scored.select(*replay.REPLAYED_FORECASTS.names), replay.REPLAYED_FORECASTS, root)
    training = read_feature_table(spark, training_plan.training_spec(), root, ["site_id", "date", "split"])
    return replay.replay_skill(read_feature_table(spark, replay.REPLAYED_FORECASTS, root),
                               replay.final_days(_records(spark, source), _lines(spark, source)), training)


def serving_parity_report(spark: SparkSession, source: str) -> DataFrame:
    """Per model input, how far served values differ from the training values of the same day."""
    return replay.serving_parity(_served(spark, source), training_set(spark, source))
