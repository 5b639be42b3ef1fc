"""Feature tables keep every state that was read, and jobs store what they report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from horizoncast import jobs
from horizoncast.operators.quality import ValidationError, expect_row_count
from horizoncast.session import list_names, warehouse
from horizoncast.sources.tables import FeatureTable, read_feature_table, upsert, write_feature_table

SPEC = FeatureTable("readings", 1, ("k", "date"), "date", (("k", "bigint", ""), ("date", "date", ""), ("v", "bigint", "")))


def _days(spark, first, n, v):
    return spark.range(n).select(F.lit(1).cast("long").alias("k"), F.date_add(F.lit(first).cast("date"), F.col("id").cast("int")).alias("date"),
                                 F.lit(v).cast("long").alias("v"))


def test_a_frame_keeps_its_state(spark, tmp_path):
    root = str(tmp_path)
    write_feature_table(_days(spark, "2024-01-01", 90, 1), SPEC, root)
    before = read_feature_table(spark, SPEC, root)
    files = set(before.where("date < '2024-02-01'").inputFiles())
    upsert(spark, SPEC, root, _days(spark, "2024-03-01", 5, 2))
    after = read_feature_table(spark, SPEC, root)
    assert before.agg(F.sum("v")).first()[0] == 90
    assert after.agg(F.sum("v")).first()[0] == 95 and after.count() == 90
    assert {f for f in files if "2024-01" in f} <= set(after.inputFiles())  # January is shared, not copied


def test_files_per_month_are_bounded(spark, tmp_path):
    rows = _days(spark, "2024-01-01", 31, 1).crossJoin(spark.range(40).withColumnRenamed("id", "s")).select(F.col("s").alias("k"), "date", "v")
    write_feature_table(rows.repartition(64), SPEC, str(tmp_path))
    assert len(read_feature_table(spark, SPEC, str(tmp_path)).inputFiles()) <= 8


def test_jobs_on_one_folder_do_not_disturb_each_other(spark, data_root):
    source = f"{data_root}/sf0.001"
    first = jobs.index_backfill(spark, source)
    n = first.count()
    jobs.index_refresh(spark, source).count()
    assert first.count() == n
    stored = f"{warehouse(spark, source)}/reports"
    assert {"index_backfill_validation", "index_refresh_validation", "index_refresh_errors"} <= set(list_names(spark, stored))


def test_run_date_bounds_the_refresh(spark, data_root):
    run_date = dt.date(2025, 12, 20)
    source = f"{data_root}/sf0.001"
    assert jobs.index_refresh(spark, source, str(run_date)).agg(F.max("date")).first()[0] <= run_date


def test_strict_row_count_lists_every_series(spark):
    series = spark.range(25).select(F.col("id").alias("k"))
    with pytest.raises(ValidationError, match="25, listed in") as error:
        expect_row_count(series, _days(spark, "2024-01-01", 0, 1), keys=["k"], strict=True)
    assert spark.read.parquet(str(error.value).split("listed in ")[1]).count() == 25
