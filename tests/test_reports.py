"""Reports and replayed runs against small tables worked out by hand, and against single runs.

All rows of the small tables are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from horizoncast.plans import reports
from horizoncast.plans.training import index_weather_view, serving_features
from horizoncast.plans.weather import weather_daily_rows
from horizoncast.streaming import ingest

DAY = dt.date(2025, 3, 1)


def _day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def test_storms_are_runs_of_consecutive_days(spark):
    ap = [(1, _day(i), float(v)) for i, v in enumerate([20, 15, 14, 30])] + [(1, _day(5), 40.0), (2, _day(6), 16.0)]
    at = lambda n: dt.datetime.combine(_day(n), dt.time())
    history = [(1, at(0), 1, 0.5), (1, at(0), 3, 0.9), (1, at(0), 5, 0.4), (1, at(1), 2, 0.9), (2, at(6), 1, 0.1)]
    found = reports.storm_warnings(spark.createDataFrame(ap, "site_id long, date date, ap float"),
                                   spark.createDataFrame(history, "site_id long, target_ts timestamp, horizon_days int, probability double"))
    assert {tuple(r) for r in found.collect()} == {
        (1, _day(0), _day(1), 2, 20.0, 3, 2, 3), (1, _day(3), _day(3), 1, 30.0, 0, 0, None),
        (1, _day(5), _day(5), 1, 40.0, 0, 0, None), (2, _day(6), _day(6), 1, 16.0, 1, 0, None)}


def test_reliability_per_band(spark):
    rows = spark.createDataFrame([(1, 0.2, 0), (1, 0.3, 1), (1, None, 1), (1, 0.9, None)], "horizon_days int, probability double, label int")
    (r,) = reports.forecast_reliability(rows).collect()
    assert (r.band, r.n_rows, r.mean_probability, r.storm_share, round(r.brier, 9)) == ("Moderate chance", 2, 0.25, 0.5, 0.265)


def test_revisions_sort_the_nowcast_rows_once(spark, data_root):
    """A second sort, for the join with the archive, would hold all rows of a task twice."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to broadcast
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    try:
        plan = reports.index_revisions(read("index_lines"), read("index_records"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "SortMergeJoin" not in plan
