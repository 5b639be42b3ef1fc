"""The minute table does not depend on how documents arrive.  All documents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from horizoncast.streaming import solar

PLASMA, MAG = ["time_tag", "density", "speed", "temperature"], ["time_tag", "bx_gsm", "bz_gsm"]


def _at(minute: int) -> str:
    return f"2025-03-31 23:{minute:02d}:00.000"


def _doc(doc_id: int, kind: str, hour: int, *rows: list, header: list | None = None, body: str | None = None) -> tuple:
    table = [header or (PLASMA if kind == "plasma" else MAG), *rows]
    return doc_id, 3, kind, dt.datetime(2025, 4, 1, hour), json.dumps(table) if body is None else body


DOCS = [
    _doc(1, "plasma", 1, [_at(58), "1", "400", "9"], [_at(59), "2", "410", None], ["2025-04-01 00:00:00.000", "3", "420", "9"]),
    _doc(2, "plasma", 2, [_at(59), None, "411", "8"], [_at(59), "2.5", None, "8"]),  # newest, its nulls included; later row wins
    _doc(3, "mag", 2, [_at(59), "0", "-5.5"], [None, "0", "1"], ["no time", "0", "1"]),
    _doc(4, "mag", 2, [_at(59), "0", "-6.5"], header=MAG),  # same arrival: the larger id wins
    _doc(5, "mag", 1, ["7", _at(57)], header=["bz_gsm", "time_tag", "time_tag"]),
    _doc(6, "mag", 3, body='{"error": "down"}'), _doc(7, "plasma", 3, body="[]"), _doc(8, "dust", 3, [_at(59)]), _doc(9, "mag", 3, body="[[1"),
]
EXPECTED = {("23:57", None, None, None, 7.0), ("23:58", 1.0, 400.0, 9.0, None), ("23:59", 2.5, None, 8.0, -6.5), ("00:00", 3.0, 420.0, 9.0, None)}


@pytest.mark.parametrize("deliveries", [[DOCS], [DOCS[:2], DOCS[2:]], [[d] for d in reversed(DOCS)], [DOCS[3:], DOCS[:5]]])
def test_any_arrival_gives_the_same_table(spark, tmp_path, deliveries):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "tables")
    for docs in deliveries:  # the stream stops after each delivery and starts again from its checkpoint
        spark.createDataFrame(docs, solar.DOC_SCHEMA).repartition(2).write.mode("append").parquet(landing)
        found = solar.ingest_solar_documents(spark, landing, root, str(tmp_path / "checkpoint"), max_files_per_trigger=1)
    assert {(f"{r.ts:%H:%M}", *r[2:]) for r in found.collect()} == EXPECTED and found.count() == 4
    rejected = {r.doc_id for r in spark.read.parquet(f"{root}/solar_minutes_quarantine").collect()}
    assert rejected == {6, 7, 8, 9}
