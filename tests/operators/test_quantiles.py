import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockpulse.operators.quantiles import (
    aggregate_with_medians,
    describe,
    collect_quantiles,
)

pytestmark = pytest.mark.usefixtures("at_any_size")

_rng = random.Random(3)
GROUPS = {
    "around zero": [_rng.gauss(0, 1) for _ in range(301)] + [0.0, -0.0],
    "inside one bin": [42.3 + _rng.random() * 1e-6 for _ in range(200)],
    "mostly tied": [5.0] * 90 + [5.0001, 4.9999, 7.0],
    "extreme": [-1e150, -1e-300, 5e-324, 1.0, 1e150],
    "single": [3.0],
    None: [1.0, 2.0],
}
QUANTILE_LEVELS = {"least": 0, "p01": 0.01, "median": 0.5, "p90": 0.9, "greatest": 1}


@pytest.fixture
def values(frame):
    rows = [
        (name, x)
        for name, group_values in GROUPS.items()
        for x in [*group_values, None]
    ]
    return frame("name STRING, x DOUBLE", *rows, ("blank", None))


def test_quantiles_are_exact(values):
    stats = {
        row.name: row
        for row in describe(values, ["x"], QUANTILE_LEVELS, by=["name"]).collect()
    }
    for name, group_values in GROUPS.items():
        expected = np.quantile(group_values, list(QUANTILE_LEVELS.values()))
        assert [stats[name][level] for level in QUANTILE_LEVELS] == pytest.approx(
            expected, rel=1e-13, abs=0
        )
    assert (stats["blank"].n, stats["blank"].median) == (0, None)


def test_computes_medians_with_other_aggregates(values):
    result_df = aggregate_with_medians(
        values, ["name"], {"n": F.count("x")}, {"middle": "x"}, 400
    )
    expected = {
        name: (len(xs), pytest.approx(statistics.median(xs)))
        for name, xs in GROUPS.items()
    }
    assert {row.name: row[1:] for row in result_df.collect()} == expected | {
        "blank": (0, None)
    }


def test_all_null_column_has_null_quantiles(frame):
    df = frame("a INT, b INT", (1, None), (2, None))
    assert collect_quantiles(df, ["a", "b"], {"m": 0.5}) == {
        "a": {"m": 1.5},
        "b": {"m": None},
    }
