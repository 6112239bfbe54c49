"""Check that jobs handle empty input tables, except those that require training data."""

import pytest

from dockpulse.catalog import discover_jobs
from dockpulse.sources.tables import SCHEMAS
from tests.helpers import started_ahead, write_table

MODULES_REQUIRING_TRAINING_DATA = (
    "analysis",
    "attribution",
    "network",
    "production",
    "requests",
    "sensitivity",
    "served",
    "weekly",
)
JOBS = {
    n: job
    for n, job in discover_jobs().items()
    if not job.__module__.endswith(MODULES_REQUIRING_TRAINING_DATA)
}

# Reports that emit a row for every column, test or dataset, even when the input is empty.
FIXED_ROW_COUNTS = {
    "college_column_profile": 14,
    "college_enrolment_summary": 2,
    "college_size_distribution": 5,
    "daily_refresh": 3,
    "daily_refresh_run": 3,
    "demand_feature_drift": 40,
    "forecast_disparity_tests": 3,
    "trip_column_profile": 16,
    "trip_duplicate_report": 3,
    "trip_duration_outliers": 2,
    "trip_numeric_summary": 6,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in SCHEMAS:
        write_table(data_dir, table, [])
    with started_ahead(
        request, lambda name: JOBS[name](spark, data_dir).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_runs_on_empty_tables(results, name):
    assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
