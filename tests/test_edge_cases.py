"""Small hand-computed cases for each semantic decision."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from horizoncast import functions as fx
from horizoncast import presets
from horizoncast.operators import clean, timeseries
from horizoncast.operators.joins import point_in_time_join
from horizoncast.operators.quality import between, validate_suite
from horizoncast.sources import index_csv


def _series(spark, values, col="v"):
    start = dt.date(2024, 1, 1)
    rows = [(1, start + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"k bigint, date date, {col} double")


def _col(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_forward_fill_keeps_leading_nulls(spark):
    df = _series(spark, [None, 1, None, 3])
    out = timeseries.forward_fill(df, ["v"], keys=["k"], time="date", bucket_days=2)
    assert _col(out, "v") == [None, 1.0, 1.0, 3.0]


def test_forward_fill_crosses_many_buckets(spark):
    vals = [5, None, None, None, None, None, None, 7, None]
    df = _series(spark, vals)
    out = timeseries.forward_fill(df, ["v"], keys=["k"], time="date", bucket_days=1)
    assert _col(out, "v") == [5.0] * 7 + [7.0, 7.0]


def test_rolling_mean_needs_full_window(spark):
    df = _series(spark, [1, 2, 3, None, 5, 6, 7])
    out = timeseries.rolling(df, "v", 3, "mean", keys=["k"], time="date", name="m")
    assert _col(out, "m") == [None, None, 2.0, None, None, None, 6.0]


def test_horizon_labels_exact_day_and_unknown(spark):
    df = _series(spark, [4, 15, 14, 32], col="ap")
    zero = timeseries.horizon_labels(df, "ap", keys=["k"], horizons=[1])
    null = timeseries.horizon_labels(df, "ap", keys=["k"], horizons=[1], unknown="null")
    assert _col(zero, "label_h1") == [1, 0, 1, 0]
    assert _col(null, "label_h1") == [1, 0, 1, None]


def test_filter_complete_rejects_negative_null_nan(spark):
    df = spark.createDataFrame([(0.0, 1.0), (-1.0, 1.0), (None, 1.0), (float("nan"), 1.0)], "a double, b double")
    assert clean.filter_complete(df, ["a", "b"]).count() == 1


def test_resample_daily_emits_empty_days(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 1), 2.0), (1, dt.datetime(2024, 1, 1, 5), 4.0),
            (1, dt.datetime(2024, 1, 3, 2), 5.0)]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp, v double")
    out = timeseries.resample_daily(df, ["v"], keys=["k"], time="ts")
    assert _col(out, "v") == [3.0, None, 5.0]


def test_slot_summary_skips_missing(spark):
    df = spark.createDataFrame([(1.0, 3.0, None, None, None, None, None, float("nan"))],
                               ", ".join(f"kp{i} double" for i in range(1, 9)))
    r = df.select(fx.row_mean([f"kp{i}" for i in range(1, 9)]).alias("m"),
                  fx.row_max([f"kp{i}" for i in range(1, 9)]).alias("x")).first()
    assert (r.m, r.x) == (2.0, 3.0)


def test_dynamic_pressure_and_coupling(spark):
    df = spark.createDataFrame([(5.0, 400.0, -2.0), (5.0, 400.0, 3.0), (5.0, 400.0, None)],
                               "d double, v double, bz double")
    vbz, neg = fx.coupling_terms("v", "bz")
    rows = df.select(fx.dynamic_pressure("d", "v").alias("p"), neg.alias("n")).collect()
    assert math.isclose(rows[0].p, 1.33808, rel_tol=1e-9)
    assert [r.n for r in rows] == [-800.0, 0.0, None]


def test_risk_bands(spark):
    df = spark.createDataFrame([(0.1999,), (0.2,), (0.4,), (0.6,), (None,)], "p double")
    assert [r.b for r in df.select(fx.risk_band("p").alias("b")).collect()] == [
        "Very unlikely", "Moderate chance", "Likely", "Very likely", None]


def test_date_from_parts_flags_impossible(spark):
    df = spark.createDataFrame([(2025, 4, 31), (2024, 2, 29), (2023, 2, 29), (None, 1, 1)], "y int, m int, d int")
    got = [r.dt for r in df.select(fx.date_from_parts("y", "m", "d").alias("dt")).collect()]
    assert got == [None, dt.date(2024, 2, 29), None, None]


def test_point_in_time_join_never_looks_ahead(spark):
    left = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 5)), (2, 1, dt.datetime(2024, 1, 1)),
                                  (3, 1, dt.datetime(2024, 3, 1))],
                                 "id bigint, k bigint, t timestamp")
    right = spark.createDataFrame([(1, dt.datetime(2024, 1, 2), 10, "a"), (1, dt.datetime(2024, 1, 5), 11, "b"),
                                   (1, dt.datetime(2024, 1, 5), 12, "c"), (1, dt.datetime(2024, 1, 6), 13, "d")],
                                  "k bigint, rt timestamp, fid bigint, v string")
    out = point_in_time_join(left, right, keys=["k"], left_time="t", right_time="rt", right_cols=["v"],
                             tiebreak=["fid"], bucket_days=1)
    assert {r.id: r.v for r in out.collect()} == {1: "c", 2: None, 3: "d"}


def test_utc_functions_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2025-12-31 23:30:00.000",)], "t string")
        r = df.select(fx.parse_utc("t").alias("ts")).select(
            F.unix_millis("ts").alias("ms"), fx.utc_date("ts").alias("d")).first()
        assert r.ms == 1767223800000 and r.d == dt.date(2025, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _line(day: dt.date, ap: int) -> str:
    kp = " ".join(["1.000"] * 8)
    aps = " ".join([str(ap)] * 8)
    return f"{day.year} {day.month:02d} {day.day:02d} 1 1.5 1 1 {kp} {aps} {ap} 100 150.0 150.0 1"


def test_older_nowcast_files_are_not_shuffled(spark):
    """The newest file of each site is found by its id; the text of all lines stays where it is."""
    from horizoncast.plans.index import latest_complete_days

    lines = spark.createDataFrame([], "file_id long, line_no int, site_id long, landed_at timestamp, line string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no side were small
    try:
        days, _ = latest_complete_days(lines)
        plan = days._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_latest_complete_days_takes_seven_then_filters(spark):
    """Made-up nowcast file: 10 days, the last incomplete (-1), so days 4 to 9 remain."""
    from horizoncast.plans.index import latest_complete_days
    base = dt.date(2024, 1, 1)
    texts = ["# made-up nowcast header"] + [_line(base + dt.timedelta(days=d), 5) for d in range(9)]
    texts.append(_line(base + dt.timedelta(days=9), 5).replace(" 5 100 ", " -1 100 "))
    landed = dt.datetime(2024, 1, 11)
    lines = spark.createDataFrame([(1, i + 1, 9, landed, t) for i, t in enumerate(texts)],
                                  "file_id bigint, line_no int, site_id bigint, landed_at timestamp, line string")
    days, errors = latest_complete_days(lines)
    got = sorted(r.date for r in days.collect())
    assert got == [base + dt.timedelta(days=d) for d in range(3, 9)]
    assert errors.count() == 0


def test_solar_features_drop_warm_up_rows(spark):
    from horizoncast.plans.solar import solar_features
    base = dt.date(2024, 1, 1)
    rows = [(3, base + dt.timedelta(days=d), 400.0 + d, -1.0 - d, 5.0, 1.0 + d) for d in range(10)]
    daily = spark.createDataFrame(rows, "probe_id bigint, date date, vsw double, bz double, density double, "
                                        "pressure double")
    got = sorted(r.date for r in solar_features(daily).collect())
    assert got == [base + dt.timedelta(days=d) for d in range(6, 10)]


def test_read_index_csv_names_absent_columns(spark):
    """Made-up CSV without the Kp columns: reading it names what is missing."""
    import os
    import tempfile
    from horizoncast.sources.index_csv import read_index_csv
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("site_id, YYYY, MM, DD, Ap\n1, 2024, 1, 1, 5\n")
    with pytest.raises(ValueError) as err:
        read_index_csv(spark, folder)
    assert "Kp1" in str(err.value) and "ap8" in str(err.value)


def test_every_file_header_is_checked(spark, tmp_path):
    good = ",".join(presets.INDEX_CSV_HEADER)
    (tmp_path / "a.csv").write_text(f"{good}\n")
    assert index_csv.read_index_csv(spark, str(tmp_path)).count() == 0
    (tmp_path / "b.csv").write_text(good.replace(",Kp3", "").replace(",Ap", "") + "\n")
    with pytest.raises(ValueError, match="Ap.*Kp3|Kp3.*Ap"):
        index_csv.read_index_csv(spark, str(tmp_path))


def test_rules_find_columns_in_any_case(spark):
    report = validate_suite(spark.createDataFrame([(12.0,)], "KP1 double"), [between("kp1", 0.0, 9.0)], table_name="t")
    assert report.first().n_unexpected == 1


def _below_first_exchange(df) -> str:
    """The steps of the plan that run on the rows as they are read."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    return plan[plan.rindex("Exchange"):]


@pytest.mark.parametrize("columns", [None, ["at", "id"]])
def test_latest_row_is_found_without_sorting_what_is_read(spark, tmp_path, columns):
    rows = [(1, 5, 1, 1.0), (1, 5, 2, 2.0), (1, 4, 9, 3.0), (2, None, 1, 4.0), (2, None, None, 5.0), (None, 1, 1, 6.0)]
    spark.createDataFrame(rows, "k long, at long, id long, v double").write.parquet(str(tmp_path / "t"))
    found = clean.latest_per_key(spark.read.parquet(str(tmp_path / "t")), ["k"], ["at", "id"], columns)
    assert "Sort" not in _below_first_exchange(found)
    assert {tuple(r)[:3] for r in found.collect()} == {(1, 5, 2), (2, None, 1), (None, 1, 1)}
