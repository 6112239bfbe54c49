import math
from datetime import datetime

import pytest

from dockpulse.operators.columns import drop_empty_columns
from dockpulse.operators.missing import (
    STRATEGIES,
    count_missing,
    drop_incomplete_rows,
    fill_missing,
)
from tests.helpers import collect_tuples

EXPECTED_FILL_VALUES = {
    "mean": 3,
    "median": 2,
    "mode": 1,
    "min": 1,
    "max": 6,
    "std": math.sqrt(7),
    "var": 7,
    "sum": 9,
    "zero": 0,
    **dict.fromkeys(["forward_fill", "ffill"], 6),
    **dict.fromkeys(["backward_fill", "bfill"], 2),
}


@pytest.fixture
def readings(frame):
    rows = [(1, 1.0, None), (2, 6.0, None), (3, math.nan, None), (4, 2.0, None)]
    return frame("n INT, x DOUBLE, blank DOUBLE", *rows)


def test_fill_missing_supports_all_strategies_case_insensitively(readings):
    wide_df = readings.selectExpr("n", *(f"x AS {strategy}" for strategy in STRATEGIES))
    filled_df = fill_missing(
        wide_df, {strategy: strategy.upper() for strategy in STRATEGIES}, ["n"]
    )
    _, observed_row, imputed_row, _ = sorted(filled_df.collect())
    assert imputed_row.asDict() == pytest.approx({"n": 3, **EXPECTED_FILL_VALUES})
    assert set(observed_row[1:]) == {6}


def test_sum_is_the_only_aggregate_that_fills_an_all_null_column(readings):
    plan = {strategy: strategy for strategy in ("sum", "mean", "median", "mode")}
    all_null_df = readings.selectExpr(*(f"blank AS {name}" for name in plan))
    assert fill_missing(all_null_df, plan).first() == (0, None, None, None)


@pytest.mark.usefixtures("daylight_saving_zone")
def test_strings_and_timestamps_are_filled_exactly(frame):
    observed_row = (" A ", datetime(2024, 3, 10, 2, 30, 0, 7))
    df = frame("name STRING, at TIMESTAMP_NTZ", observed_row, (None, None))
    assert collect_tuples(fill_missing(df, {"name": "mode", "at": "max"})) == [
        observed_row,
        observed_row,
    ]


@pytest.mark.parametrize(
    ("plan", "complaint"),
    [
        ({}, "empty"),
        ({"y": "mean"}, "columns: y"),
        ({"x": "guess"}, "guess"),
        ({"x": "ffill"}, "order"),
    ],
)
def test_fill_missing_rejects_invalid_plans(readings, plan, complaint):
    with pytest.raises(ValueError, match=complaint):
        fill_missing(readings, plan)


def test_drops_and_counts_missing_values(readings):
    assert collect_tuples(drop_incomplete_rows(readings, ["x"]), "n") == [
        (1,),
        (2,),
        (4,),
    ]
    assert drop_empty_columns(readings).columns == ["n", "x"]
    assert count_missing(readings) == (4, {"n": 0, "x": 1, "blank": 4})
    with pytest.raises(ValueError, match=r"x \(1\), blank \(4\)"):
        count_missing(readings, fail=True)
