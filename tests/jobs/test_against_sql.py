"""Check that every job with a reference SQL query returns the same result as that query."""

from functools import partial

import pytest

from dockpulse.catalog import discover_jobs
from dockpulse.sql import has_sql
from tests.helpers import (
    DST_TIMEZONE_CONF,
    assert_same_rows,
    paths_for_huge_tables,
    get_physical_plan,
    spark_settings,
    run_duckdb_query,
    started_ahead,
)

JOBS = {name: job for name, job in discover_jobs().items() if has_sql(name)}

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


def check_job(spark, data_dir, name):
    result = JOBS[name](spark, data_dir)
    actual = result.toArrow()
    expected = run_duckdb_query(data_dir, name)
    assert expected.num_rows
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.cast(actual.schema).to_pylist())
    assert not [
        operator for operator in SLOW_OPERATORS if operator in get_physical_plan(result)
    ]


@pytest.fixture(scope="class")
def sample_checks(request, spark, small_data):
    with started_ahead(request, partial(check_job, spark, small_data)) as futures:
        yield futures


@pytest.fixture(scope="class")
def odd_checks(request, spark, odd_data):
    with (
        paths_for_huge_tables(spark),
        spark_settings(spark, DST_TIMEZONE_CONF),
        started_ahead(request, partial(check_job, spark, odd_data)) as futures,
    ):
        yield futures


@pytest.mark.parametrize("name", JOBS)
class TestOnSampleTables:
    def test_job_matches_reference_sql(self, sample_checks, name):
        sample_checks[name].result()


@pytest.mark.parametrize("name", JOBS)
class TestOnEdgeCasesWithLargeTableCodePaths:
    def test_job_matches_reference_sql(self, odd_checks, name):
        odd_checks[name].result()
