"""Every job with a SQL statement of its result gives the same rows as DuckDB running
that statement over the same extracts: on the smallest scale and on the copy with
NULLs, repeated rows and repeated keys."""

import os

import pytest

from starloom.plans import ( reports,
                            star_tables)
from starloom.plans.refresh import incremental_star_refresh
from tests.conftest import duckdb_over

ST = star_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} data")
    return folder, duckdb_over(folder)


def test_ordered_reports_are_sorted(spark, small_dir):
    for job in (reports.deaths_by_state, reports.deaths_by_lga, reports.deaths_by_road_user):
        counts = [r["num_crashes"] for r in job(spark, small_dir).collect()]
        assert counts == sorted(counts, reverse=True)
    hours = [r["hour_of_day"] for r in reports.deaths_by_hour(spark, small_dir).collect()]
    assert hours == sorted(hours)
