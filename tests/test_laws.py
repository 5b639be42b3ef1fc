"""Laws the jobs promise: idempotent upserts, stream equals batch, serving equals training."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import compare
from horizoncast import jobs, presets
from horizoncast.plans import index as index_plan
from horizoncast.plans import training as training_plan
from horizoncast.plans import weather as weather_plan
from horizoncast.session import read_table
from horizoncast.sources.payloads import read_header_array_json
from horizoncast.sources.tables import FeatureTable, read_feature_table, upsert
from horizoncast.streaming import ingest


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


SPEC = FeatureTable(name="t", version=1, keys=("k", "date"), time="date",
                    columns=(("k", "bigint", "key"), ("date", "date", "day"), ("v", "float", "value")))


def test_upsert_replaces_by_key_and_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    stored = spark.createDataFrame([(1, d1, 1.0), (1, d2, 2.0)], "k bigint, date date, v float")
    batch = spark.createDataFrame([(1, d2, 5.0), (1, d3, 3.0)], "k bigint, date date, v float")
    upsert(spark, SPEC, root, stored)
    upsert(spark, SPEC, root, batch)
    once = _rows(read_feature_table(spark, SPEC, root), ["date"])
    upsert(spark, SPEC, root, batch)
    twice = _rows(read_feature_table(spark, SPEC, root), ["date"])
    assert once == twice == [(1, d1, 1.0), (1, d2, 5.0), (1, d3, 3.0)]


def test_ordered_upsert_ignores_batch_split(spark):
    spec = FeatureTable(name="h", version=1, keys=("k", "date"), time="date",
                        columns=(("k", "bigint", "key"), ("date", "date", "day"),
                                 ("v", "float", "value"), ("w", "bigint", "written")))
    rows = [(1, dt.date(2024, 1, d % 3 + 1), float(d), d) for d in range(12)]
    all_at_once, in_parts = tempfile.mkdtemp(), tempfile.mkdtemp()
    df = spark.createDataFrame(rows, "k bigint, date date, v float, w bigint")
    upsert(spark, spec, all_at_once, df.groupBy("k", "date").agg(F.max_by("v", "w").alias("v"),
                                                                 F.max("w").alias("w")), order=["w"])
    for part in (rows[8:], rows[:4], rows[4:8], rows[:4]):
        p = spark.createDataFrame(part, "k bigint, date date, v float, w bigint")
        best = p.groupBy("k", "date").agg(F.max_by("v", "w").alias("v"), F.max("w").alias("w"))
        upsert(spark, spec, in_parts, best, order=["w"])
    assert _rows(read_feature_table(spark, spec, all_at_once), ["date"]) == \
        _rows(read_feature_table(spark, spec, in_parts), ["date"])


def _nowcast_line(day: dt.date, ap: int) -> str:
    kp = "  ".join(["1.000"] * 8)
    aps = " ".join([str(ap)] * 8)
    return f"{day.year} {day.month:02d} {day.day:02d} 1 1.5 1 1 {kp} {aps} {ap} 100 150.0 150.0 1"


def test_stream_equals_batch_after_restart_and_duplicate(spark):
    """Made-up nowcast files: later files revise days; one file is delivered twice."""
    base = dt.date(2024, 1, 1)
    t0 = dt.datetime(2024, 1, 10)
    files = []
    for f in range(6):
        landed = t0 + dt.timedelta(hours=f)
        lines = ["# made-up nowcast file for the test", ""]
        lines += [_nowcast_line(base + dt.timedelta(days=d), 10 * f + d) for d in range(f, f + 4)]
        lines.append("2024 01 99 cut short")
        files.append([(100 + f, i + 1, 7, landed, text) for i, text in enumerate(lines)])
    schema = ingest.LINE_SCHEMA
    root = tempfile.mkdtemp(prefix="ingest-")
    landing, ckpt = f"{root}/landing", f"{root}/ckpt"
    records = spark.createDataFrame(
        [(7, 1, t0 - dt.timedelta(days=1), base.year, base.month, base.day + d, *([0.5] * 8), *([3] * 8), 3)
         for d in range(12)],
        "site_id bigint, file_id bigint, landed_at timestamp, yyyy int, mm int, dd int, "
        + ", ".join(f"kp{i} double" for i in range(1, 9)) + ", "
        + ", ".join(f"ap{i} int" for i in range(1, 9)) + ", ap int")
    ingest.backfill_tracked(spark, records, root)
    for f in (3, 4, 5):
        spark.createDataFrame(files[f], schema).coalesce(1).write.mode("append").parquet(landing)
    ingest.ingest_available(spark, landing, root, ckpt, max_files_per_trigger=1)
    for f in (0, 1, 2, 4):
        spark.createDataFrame(files[f], schema).coalesce(1).write.mode("append").parquet(landing)
    streamed = ingest.ingest_available(spark, landing, root, ckpt, max_files_per_trigger=2)
    got = {(r.date, r.ap) for r in streamed.collect()}
    want = {}
    for d in range(12):
        want[base + dt.timedelta(days=d)] = 3.0
    for f in range(6):
        for d in range(f, f + 4):
            want[base + dt.timedelta(days=d)] = float(10 * f + d)
    assert got == set(want.items())


def test_serving_row_equals_training_row(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    view = training_plan.index_weather_view(jobs._index_daily(spark, source), jobs._weather_daily(spark, source))
    serving = training_plan.serving_features(view).rows
    training = training_plan.training_frame(view)
    cols = ["site_id", "date", *presets.MODEL_INPUTS]
    joined = serving.select(*cols).join(training.select(*cols), ["site_id", "date"], "inner")
    assert serving.count() > 0 and joined.count() == serving.count()
    s = _rows(serving.select(*cols), ["site_id"])
    t = _rows(training.join(serving.select("site_id", "date"), ["site_id", "date"]).select(*cols), ["site_id"])
    assert s == t


def test_weather_refresh_equals_full_backfill(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    refreshed = jobs.weather_refresh(spark, source)
    full = weather_plan.weather_daily_rows(read_table(spark, source, "weather_payloads"))
    order = ["site_id", "date"]
    assert _rows(refreshed, order) == _rows(full.select(*refreshed.columns), order)


def test_index_refresh_twice_equals_once(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="refresh-")
    lines = read_table(spark, source, "index_lines")
    index_plan.index_backfill(spark, read_table(spark, source, "index_records"), root)
    once = _rows(index_plan.index_refresh(spark, lines, root).table, ["site_id", "date"])
    twice = _rows(index_plan.index_refresh(spark, lines, root).table, ["site_id", "date"])
    assert once == twice


def test_header_array_rows_per_document(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.001"), "wind_feed_docs")
    rows = read_header_array_json(docs).groupBy("doc_id").count()
    want = docs.select("doc_id", (F.size(F.from_json("body", "array<array<string>>")) - 1).alias("n"))
    assert rows.join(want, "doc_id").where(F.col("count") != F.col("n")).count() == 0


def test_export_index_csv_round_trip(spark, data_root):
    source = os.path.join(data_root, "odd")
    back = jobs.export_index_csv(spark, source)
    con = compare.duck(source)
    cols = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
                     if c in presets.INDEX_DOUBLE_COLUMNS else c for c in presets.INDEX_TEXT_COLUMNS)
    problems = compare.diff(back, con, f"SELECT site_id, {cols} FROM index_records")
    assert not problems, problems


@pytest.mark.parametrize("name", ["training_set", "point_in_time_join", "roc_auc", "clean_hourly_archive",
                                  "live_solar_serving", "index_backfill", "hindcast_skill"])
def test_no_python_udf_in_plans(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_features_do_not_look_ahead(spark, data_root):
    """Changing rows after a day leaves that day's model inputs unchanged."""
    source = os.path.join(data_root, "sf0.001")
    daily = jobs._index_daily(spark, source)
    weather = jobs._weather_daily(spark, source)
    cut = dt.date(2025, 6, 1)
    later = F.col("date") > F.lit(cut)
    changed = daily.withColumns({c: F.when(later, F.col(c) * 2 + 1).otherwise(F.col(c)).cast("float")
                                 for c in presets.INDEX_MEASURES})
    cols = ["site_id", "date", *presets.MODEL_INPUTS]
    a = training_plan.training_frame(training_plan.index_weather_view(daily, weather))
    b = training_plan.training_frame(training_plan.index_weather_view(changed, weather))
    early = F.col("date") <= F.lit(cut)
    assert _rows(a.where(early).select(*cols), ["site_id", "date"]) == \
        _rows(b.where(early).select(*cols), ["site_id", "date"])


@pytest.mark.parametrize("bucket_days", [1, 7, 365])
def test_forward_fill_does_not_depend_on_bucket_width(spark, data_root, bucket_days):
    from horizoncast.operators import timeseries
    from horizoncast.plans import solar as solar_plan
    source = os.path.join(data_root, "sf0.001")
    hourly = solar_plan.hourly_readings(read_table(spark, source, "wind_archive"))
    base = timeseries.forward_fill(hourly, presets.SOLAR_BASE, keys=["probe_id"], time="ts")
    other = timeseries.forward_fill(hourly, presets.SOLAR_BASE, keys=["probe_id"], time="ts",
                                    bucket_days=bucket_days)
    assert _rows(base, ["probe_id", "ts"]) == _rows(other, ["probe_id", "ts"])
