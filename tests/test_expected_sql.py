"""Every job with a stated result matches its DuckDB SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import diff, duckdb_rows, spark_rows
from tripworks.plans import jobs
from tripworks.plans.expected_sql import EXPECTED_SQL, EXPECTED_SQL_WITHOUT_TRIP_ID


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    expected = duckdb_rows(source, EXPECTED_SQL[name])
    got = spark_rows(getattr(jobs, name)(spark, source))
    assert diff(got, expected) is None, diff(got, expected)


def test_sql_gives_the_documented_check_values(tiny_dir):
    cols, rows = duckdb_rows(tiny_dir, EXPECTED_SQL["row_funnel"])
    funnel = {r[0]: r[1] for r in rows}
    assert funnel["raw"] == funnel["bronze"] and funnel["silver"] == funnel["gold"]


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL_WITHOUT_TRIP_ID))
def test_row_level_job_matches_sql_except_trip_id(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, source)
    got = spark_rows(result)
    assert diff(got, duckdb_rows(source, EXPECTED_SQL_WITHOUT_TRIP_ID[name]), ignore=("trip_id",)) is None
    ids = [r[got[0].index("trip_id")] for r in got[1]]
    assert len(set(ids)) == len(ids)
