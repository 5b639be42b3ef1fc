"""Reports on storms, nowcast revisions and the reliability of forecasts."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from horizoncast import presets
from horizoncast.functions import date_from_parts, risk_band, utc_date
from horizoncast.operators import metrics
from horizoncast.operators.clean import filter_complete, latest_per_key
from horizoncast.plans.index import nowcast_days_of


def storms(index_daily: DataFrame, threshold: float = presets.AP_STORM_THRESHOLD) -> DataFrame:
    """Longest runs of consecutive calendar days at or above the threshold, per site."""
    days = index_daily.where(F.col("ap") >= threshold).select("site_id", "date", "ap")
    place = F.row_number().over(Window.partitionBy("site_id").orderBy("date"))
    runs = days.withColumn("run", F.date_sub("date", place))  # the same for all days of a run
    return runs.groupBy("site_id", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").cast("int").alias("n_days"),
        F.max("ap").alias("peak_ap")).drop("run")


def storm_warnings(index_daily: DataFrame, history: DataFrame) -> DataFrame:
    """Every storm with the stored forecasts of its first day and how early they warned."""
    warned = F.col("probability") >= presets.DECISION_THRESHOLD
    onsets = history.groupBy("site_id", utc_date("target_ts").alias("start_date")).agg(
        F.count("*").alias("n_forecasts"), F.count_if(warned).alias("n_warnings"),
        F.max(F.when(warned, F.col("horizon_days"))).alias("lead_days"))
    return storms(index_daily).join(onsets, ["site_id", "start_date"], "left").select(
        "site_id", "start_date", "end_date", "n_days", "peak_ap", F.coalesce("n_forecasts", F.lit(0)).alias("n_forecasts"),
        F.coalesce("n_warnings", F.lit(0)).alias("n_warnings"), "lead_days")


def index_revisions(lines: DataFrame, records: DataFrame) -> DataFrame:
    """How each nowcast changed a day's preliminary values before the definitive archive row arrived.

    Deliveries that repeat the values before them are not revisions.  Values are doubles.
    """
    final = records.where((F.col("d") == 2) & (F.col("ap") >= 0)).select(
        "site_id", date_from_parts("yyyy", "mm", "dd").alias("date"), "landed_at", "file_id", F.col("ap").cast("double").alias("ap"))
    final = latest_per_key(final.where("date is not null"), ["site_id", "date"], ["landed_at", "file_id", "ap"]).select(
        "site_id", "date", F.col("landed_at").alias("final_at"), F.col("ap").alias("final_ap"))
    # The narrow side is hashed: a sort for the join would hold the wide rows a second time beside the window's.
    versions = (filter_complete(nowcast_days_of(lines)).join(final.hint("shuffle_hash"), ["site_id", "date"], "left")
                .where("final_at is null or landed_at < final_at"))
    order = Window.partitionBy("site_id", "date").orderBy("landed_at", "file_id", "line_no")
    before = F.lag(F.struct(*presets.INDEX_MEASURES)).over(order)
    compared = versions.withColumn("before", before).where(
        F.col("before").isNull() | (F.struct(*presets.INDEX_MEASURES) != F.col("before")))
    changed = reduce(add, [(F.col(c) != F.col(f"before.{c}")).cast("int") for c in presets.INDEX_MEASURES])
    kp = F.greatest(*[F.abs(F.col(c) - F.col(f"before.{c}")) for c in presets.KP_SLOTS])
    revised = compared.withColumns({"n_changed": changed, "ap_change": F.col("ap") - F.col("before.ap"), "kp_change": kp})
    return revised.select(
        "site_id", "date", (F.row_number().over(order) - 1).alias("revision_no"), "landed_at", "ap", "n_changed", "ap_change",
        "kp_change", "final_ap", (F.col("final_ap") - F.col("ap")).alias("final_gap"))


def forecast_reliability(hind: DataFrame) -> DataFrame:
    """Per horizon and risk band: mean forecast, share of storms that followed, and Brier score."""
    rows = hind.where("label is not null and probability is not null").withColumn("band", risk_band("probability"))
    return rows.groupBy("horizon_days", "band").agg(
        F.count("*").alias("n_rows"), F.avg("probability").alias("mean_probability"), F.avg("label").alias("storm_share"),
        F.avg((F.col("probability") - F.col("label")) * (F.col("probability") - F.col("label"))).alias("brier"))


def model_thresholds(runs: DataFrame, hind: DataFrame) -> DataFrame:
    """Each registered run with the threshold that gives its observed forecasts the best F1."""
    groups = ["horizon_days", "model_version"]
    best = metrics.best_thresholds(metrics.score_counts(hind, groups), groups).withColumnRenamed("model_version", "version")
    return runs.join(best, ["horizon_days", "version"], "left").select(
        "run_id", "model_name", "horizon_days", "version", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("threshold", F.lit(presets.DECISION_THRESHOLD)).alias("threshold"),
        F.coalesce("f1", F.lit(0.0)).alias("f1"), F.coalesce("default_f1", F.lit(0.0)).alias("default_f1"), "path")


def retirements(runs: DataFrame) -> DataFrame:
    """Which runs stay: champions, each name's highest version, and the pinned version 1."""
    highest = F.max("version").over(Window.partitionBy("model_name"))
    keep = (F.col("alias") == "champion") | (F.col("version") == highest) | (F.col("version") == 1)
    return runs.select("run_id", "model_name", "version", "path", F.coalesce(keep, F.lit(False)).alias("keep"))
