import pytest

from tests.helpers import collect_tuples


@pytest.fixture
def run(spark, make_data):
    """Run a job on tables given as lists of dicts. Tables persist across calls within a test."""
    return lambda job, **tables: job(spark, make_data(**tables))


@pytest.fixture
def expect():
    """Assert that the selected columns, sorted by row, match the expected rows.

    Floats are compared with a tolerance to allow for rounding error.
    """

    def assert_rows_match(df, columns, *expected_rows):
        def approx_if_float(value):
            return pytest.approx(value, abs=1e-6) if isinstance(value, float) else value

        assert collect_tuples(df, *columns.split()) == [
            tuple(map(approx_if_float, row)) for row in expected_rows
        ]

    return assert_rows_match
