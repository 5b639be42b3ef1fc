"""Per-horizon models: a planted signal is learned; saving and loading keeps the scores."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from horizoncast import jobs, presets
from horizoncast.operators.quality import ValidationError, between, validate_suite
from horizoncast.session import warehouse


def _frame(spark, n=600, seed=3):
    """Made-up training rows: the storm label follows kp8, other inputs are noise."""
    rnd = random.Random(seed)
    start = dt.date(2020, 1, 1)
    rows = []
    for i in range(n):
        kp8 = rnd.uniform(0, 9)
        vals = [rnd.uniform(0, 9) for _ in range(7)] + [kp8] + [rnd.uniform(0, 50) for _ in range(8)]
        vals += [None if i % 7 == 0 else rnd.uniform(0, 100), rnd.uniform(0, 5), rnd.uniform(0, 3e4)]
        vals += [rnd.uniform(0, 9) for _ in range(2)] + [None if i < 3 else rnd.uniform(0, 9) for _ in range(6)]
        label = int(kp8 > 5)
        rows.append((1, start + dt.timedelta(days=i), *vals, *([label] * 5), "train" if i < 480 else "test"))
    schema = ("site_id bigint, date date, " + ", ".join(f"{c} float" for c in presets.MODEL_INPUTS) + ", "
              + ", ".join(f"{c} int" for c in presets.LABELS) + ", split string")
    return spark.createDataFrame(rows, schema)


def test_daily_forecast_by_run_date(spark, data_root, tmp_path):
    """What lands after the run date changes nothing; series and exports add up."""
    source, later = f"{data_root}/sf0.001", str(tmp_path / "later")
    small = {"max_iter": 2}
    for name, arrived, key in (("index_records", "landed_at", "file_id"), ("index_lines", "landed_at", "file_id"),
                               ("weather_payloads", "fetched_at", "payload_id")):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        # Made up: everything arrives once more, long after the run.
        again = rows.withColumn(arrived, F.col(arrived) + F.expr("interval 7300 days")).withColumn(key, F.col(key) + 10**12)
        if name == "index_records":
            again = again.withColumn("ap", F.lit(300))
        rows.unionByName(again).write.parquet(f"{later}/{name}.parquet")
    past = {tuple(r) for r in jobs.daily_forecast(spark, later, "2026-01-09", small).collect()}
    assert past == {tuple(r) for r in jobs.daily_forecast(spark, source, params=small).collect()} and past
    root = warehouse(spark, later)
    sites = {r[0] for r in past}
    assert len(past) == 5 * len(sites)
    exported = spark.read.text(f"{root}/exports/forecasts").collect()
    assert {r.site_id for r in exported} == sites
    assert all(len(json.loads(r.value)) == 5 for r in exported)
    skipped = {r.site_id for r in spark.read.parquet(f"{root}/reports/skipped_series/*").collect()}
    every = {r.site_id for r in jobs.index_refresh(spark, later).select("site_id").distinct().collect()}
    assert skipped | sites == every and not skipped & sites


def test_validation_raises_when_asked(spark):
    df = spark.createDataFrame([(1.0,), (12.0,)], "kp1 double")
    report = validate_suite(df, [between("kp1", 0.0, 9.0)], table_name="t")
    assert report.first().n_unexpected == 1
    with pytest.raises(ValidationError):
        validate_suite(df, [between("kp1", 0.0, 9.0)], table_name="t", on_fail="raise")
