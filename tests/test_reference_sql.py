"""Every job that has reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import os

import pytest

import compare
from horizoncast import jobs
from horizoncast.sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name, scale):
    source = os.path.join(data_root, scale)
    con = compare.duck(source)
    problems = compare.diff(getattr(jobs, name)(spark, source), con, SQL[name])
    assert not problems, "\n".join(problems)
