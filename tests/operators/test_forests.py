"""Tests that branched forests are comparable to Spark ML and respect their hyperparameters."""

import numpy as np
import pytest

from dockpulse.operators import forests, trees
from dockpulse.operators.forests import BranchedForest, feature_subset_size
from dockpulse.operators.trees import (
    TrainingDataset,
    RandomForestConfig,
    TreeModel,
    fit,
)
from tests.helpers import collect_dicts, collect_tuples
from tests.statistics_by_hand import rmse

FEATURES = ["a", "b", "c", "constant"]
SETTINGS = RandomForestConfig(max_trees=8, max_depth=9, min_leaf=10, split_features="3")


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = (
        "pmod(hash(id, 1), 20) a",
        "pmod(hash(id, 2), 997) / 100 b",
        "pmod(hash(id), 3) c",
    )
    df = spark.range(8000).selectExpr("id", *feature_exprs, "1 AS constant")
    return df.selectExpr("*", "a * c + b * b / 4 + pmod(hash(id, 3), 20) AS actual")


@pytest.fixture
def in_branches(monkeypatch):
    monkeypatch.setattr(trees, "_FEW_LEAVES", 0)
    monkeypatch.setattr(forests, "BRANCH_ROWS", 2000)


def test_large_model_uses_branched_forest(rows):
    model = fit(RandomForestConfig(40, 20, 1), rows, FEATURES, "actual", ["id"])
    assert isinstance(model.ensemble, BranchedForest)
    assert model.size()["trees"] == 40
    assert sum(map(len, model.ensemble.trunks)) < model.size()["nodes"] / 20


def test_branched_forest_is_comparable_to_spark_ml(rows, monkeypatch):
    dataset = TrainingDataset(rows.filter("id < 6000"), FEATURES, "actual", ["id"])
    spark_ml_model = dataset.fit(SETTINGS)
    monkeypatch.setattr(trees, "_FEW_LEAVES", 0)
    branched_model = dataset.fit(SETTINGS)
    test_df = rows.filter("id >= 6000")
    errors = [
        rmse(collect_dicts(model.predict(test_df)))
        for model in (branched_model, spark_ml_model)
    ]
    assert errors[0] == pytest.approx(errors[1], rel=0.02)
    assert branched_model.size() == pytest.approx(spark_ml_model.size(), rel=0.05)
    assert branched_model.importances() == pytest.approx(
        spark_ml_model.importances(), abs=0.05
    )


def test_branches_respect_row_limit_and_hyperparameters(rows, in_branches):
    forest = fit(SETTINGS, rows, FEATURES, "actual", ["id"]).ensemble
    branches = list(
        forests._decompress_arrays(
            forest.branches.toArrow()["nodes"], forests._NODE_DTYPE
        )
    )
    assert max(branch["draws"][0] for branch in branches) <= 2000
    for branch in branches:
        assert branch["draws"][branch["left"] == 0].sum() == branch["draws"][0]
    for trunk in forest.trunks:
        assert trunk["draws"][trunk["left"] == 0].sum() == pytest.approx(8000, rel=0.05)
    nodes = np.concatenate(branches)
    assert (nodes["draws"].min(), nodes["depth"].max()) == (10, 9)


def test_model_is_unchanged_by_partitioning_and_save_load(
    rows, workspace, in_branches, monkeypatch
):
    model = fit(SETTINGS, rows, FEATURES, "actual", ["id"])
    fit(SETTINGS, rows.repartition(3), FEATURES, "actual", ["id"]).save(
        workspace, "again"
    )
    loaded_model = TreeModel.load(workspace, "again")
    expected = collect_tuples(model.predict(rows))
    monkeypatch.setattr(forests, "_ROWS_PER_TASK", 7000)
    assert collect_tuples(loaded_model.predict(rows.repartition(5))) == expected
    assert (loaded_model.size(), loaded_model.importances()) == (
        model.size(),
        model.importances(),
    )


def test_predict_handles_duplicates_missing_values_and_empty_input(
    spark, frame, in_branches
):
    train_df = spark.range(400).selectExpr(
        "id", "id % 10 AS signal", "id % 10 * 3 AS actual"
    )
    model = fit(RandomForestConfig(max_trees=3), train_df, ["signal"], "actual", ["id"])
    input_df = frame(
        "signal DOUBLE", (4.0,), (4.0,), (None,), (float("nan"),), (float("inf"),)
    )
    assert collect_tuples(model.predict(input_df), "predicted") == [
        (0,),
        (0,),
        (12,),
        (12,),
        (27,),
    ]
    assert model.predict(input_df).columns == ["signal", "predicted"]
    assert model.predict(input_df.filter("signal < 0")).count() == 0


def test_predicts_weighted_mean_when_no_split_is_possible(spark, in_branches):
    train_df = spark.range(4000).selectExpr(
        "id", "1 constant", "id % 2 actual", "1 + id % 2 * 8 w"
    )
    model = TrainingDataset(train_df, ["constant"], "actual", ["id"], weight="w").fit(
        RandomForestConfig(max_trees=3)
    )
    assert model.size() == {"trees": 3, "nodes": 3}
    assert model.predict(train_df).first().predicted == pytest.approx(0.9, abs=0.01)


def test_feature_subset_size():
    expected = {
        "all": 40,
        "sqrt": 7,
        "log2": 6,
        "onethird": 14,
        "auto": 14,
        "3": 3,
        "0.5": 20,
    }
    assert {
        strategy: feature_subset_size(strategy, 40, trees=2) for strategy in expected
    } == expected


def test_rows_are_routed_only_to_selected_trunk_leaves():
    trunk = np.zeros(5, forests._NODE_DTYPE)
    trunk["left"][:2], trunk["bin"][0] = (1, 3), 1
    # Traversing the left subtree would access an out-of-range feature index.
    trunk["input"][1] = 9
    bins = np.array([[0, 2, 1, 3]], "u1")
    leaf_mask = np.arange(5) == 2
    [(leaf, row_indices)] = forests._group_rows_by_leaf(
        trunk, bins, np.arange(4), leaf_mask
    )
    assert (leaf, row_indices.tolist()) == (2, [1, 3])


@pytest.mark.parametrize(("weight", "terms"), [(1, 2), (3, 3)])
def test_unit_weights_are_reused_as_row_counts(weight, terms):
    row_stats = forests._prepend_counts(weight * np.array([[1.0, 1, 1], [2, 4, 8]]))
    sums = np.array(forests._sum_by_cell(np.array([0, 1, 1]), row_stats, 2))
    assert len(row_stats) == terms
    assert sums.tolist() == [[1, 2], [weight, 2 * weight], [2 * weight, 12 * weight]]
