"""Tests for hyperparameter tuning of random forests stored as tables."""

from datetime import date
from unittest.mock import Mock

import pytest

from dockpulse.operators import forests, trees
from dockpulse.operators.trees import TrainingDataset, RandomForestConfig
from dockpulse.sources.tables import read_table
from tests.helpers import collect_tuples
from tests.statistics_by_hand import mae


def test_fit_all_trains_once_per_leaf_size_and_matches_standalone_fits(
    spark, large_forests, monkeypatch
):
    train_df = spark.range(3000).selectExpr(
        "id", "id % 31 a", "id % 29 b", "hash(id) % 50 actual"
    )
    dataset = TrainingDataset(train_df, ["a", "b"], "actual", ["id"])
    grid = [
        RandomForestConfig(3, 1, 5, "1"),
        RandomForestConfig(2, 5, 5, "1"),
        RandomForestConfig(1, 9, 5, "1"),
        RandomForestConfig(1, 9, 20, "1"),
    ]
    grow_forest_spy = Mock(wraps=forests.grow_forest)
    monkeypatch.setattr(trees, "grow_forest", grow_forest_spy)
    models = dataset.fit_all(grid, at_once=4)
    assert grow_forest_spy.call_count == 2
    assert [model.settings for model in models] == grid
    for pruned in models[:2]:
        standalone = dataset.fit(pruned.settings)
        assert collect_tuples(pruned.predict(train_df)) == collect_tuples(
            standalone.predict(train_df)
        )
        assert (pruned.size(), pruned.importances()) == (
            standalone.size(),
            standalone.importances(),
        )
