"""Tests that staggered boosting is comparable to Spark ML and respects its hyperparameters."""

from dataclasses import replace

import numpy as np
import pytest

from dockpulse.operators import boosting, trees
from dockpulse.operators.boosting import StaggeredTrees
from dockpulse.operators.trees import GBTConfig, TrainingDataset, TreeModel, fit
from tests.helpers import group_rows, collect_dicts, collect_tuples
from tests.statistics_by_hand import rmse

FEATURES = ["a", "b", "c", "constant"]
SETTINGS = GBTConfig(max_trees=12, max_depth=3, row_share=0.8, feature_share=0.7)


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
def staggered(monkeypatch):
    monkeypatch.setattr(trees, "_FEW_ROUNDS", 0)


def test_long_fit_runs_one_job_per_round_and_reports_correct_rmse(spark, rows):
    train_df = rows.filter("id < 6000")
    validation_df = rows.filter("id >= 6000")
    dataset = TrainingDataset(train_df, FEATURES, "actual", ["id"], validation_df)
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    previous_job_id = max(get_job_ids())
    curve = dataset.learning_curve(GBTConfig(max_trees=110, max_depth=3, rate=0.01))
    assert max(get_job_ids()) - previous_job_id < 130
    assert curve.model.size()["trees"] == 110
    assert curve.train_rmse == sorted(curve.train_rmse, reverse=True)
    for errors, split_df in (
        (curve.train_rmse, train_df),
        (curve.validation_rmse, validation_df),
    ):
        assert errors[-1] == pytest.approx(
            rmse(collect_dicts(curve.model.predict(split_df)))
        )


def test_small_model_uses_spark_ml(rows):
    model = fit(GBTConfig(max_depth=2, patience=2), rows, FEATURES, "c", ["id"])
    assert not isinstance(model.ensemble, StaggeredTrees)


@pytest.mark.parametrize("settings", [GBTConfig(10, 1), GBTConfig(1, 4, min_leaf=300)])
def test_non_overlapping_trees_match_spark_ml(rows, request, settings):
    weighted_df = rows.selectExpr("*", "0.3D + id % 4 AS w")
    dataset = TrainingDataset(weighted_df, ["a", "c"], "actual", ["id"], weight="w")
    expected = collect_tuples(dataset.fit(settings).predict(rows), "id", "predicted")
    request.getfixturevalue("staggered")
    actual = collect_tuples(dataset.fit(settings).predict(rows), "id", "predicted")
    assert np.array(actual) == pytest.approx(np.array(expected))


def test_staggered_rmse_is_no_worse_than_spark_ml(rows, request):
    test_df = rows.filter("id >= 6000")
    settings = replace(SETTINGS, max_trees=40)
    dataset = TrainingDataset(
        rows.filter("id < 6000"), FEATURES, "actual", ["id"], test_df
    )
    spark_ml_model = dataset.fit(settings)
    request.getfixturevalue("staggered")
    errors = [
        rmse(collect_dicts(model.predict(test_df)))
        for model in (dataset.fit(settings), spark_ml_model)
    ]
    assert errors[0] <= errors[1]


def test_model_is_unchanged_by_partitioning_and_save_load(
    rows, workspace, staggered, monkeypatch
):
    model = fit(SETTINGS, rows, FEATURES, "actual", ["id"])
    monkeypatch.setattr(boosting, "_MOST_ROWS", 1100)
    monkeypatch.setattr(boosting, "_FAN_IN", 3)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_UPDATE", 2)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_CHECKPOINT", 4)
    fit(SETTINGS, rows.repartition(3), FEATURES, "actual", ["id"]).save(
        workspace, "again"
    )
    loaded_model = TreeModel.load(workspace, "again")
    assert collect_tuples(loaded_model.predict(rows)) == collect_tuples(
        model.predict(rows)
    )
    assert (loaded_model.size(), loaded_model.importances()) == (
        model.size(),
        model.importances(),
    )
    assert model.importances()["constant"] == 0
    assert model.predict(rows.filter("id < 0")).collect() == []


def test_deep_tree_respects_min_leaf_and_predicts_leaf_means(rows, staggered):
    model = fit(GBTConfig(1, 10, min_leaf=7), rows, FEATURES, "actual", ["id"])
    leaves = group_rows(collect_dicts(model.predict(rows)), "predicted")
    assert len(leaves) > 256
    assert min(map(len, leaves.values())) == 7
    for predicted, leaf_rows in leaves.items():
        assert predicted == pytest.approx(np.mean([row["actual"] for row in leaf_rows]))


def test_fit_accepts_single_row_and_rejects_null_labels(rows, staggered):
    model = fit(GBTConfig(patience=1), rows.filter("id = 5"), FEATURES, "id", ["id"])
    assert model.predict(rows).first().predicted == 5
    with pytest.raises(ValueError, match="must be finite"):
        fit(
            SETTINGS,
            rows.selectExpr("*", "nullif(a, 3) AS gappy"),
            FEATURES,
            "gappy",
            ["id"],
        )


def test_skips_histograms_for_leaves_too_small_to_split(rows, staggered, monkeypatch):
    original_best_splits = boosting._best_splits
    row_counts = []

    def spy_best_splits(sums, sizes, *args):
        row_counts.extend(sums[0, : sizes[0]].sum(0).imag)
        return original_best_splits(sums, sizes, *args)

    monkeypatch.setattr(boosting, "_best_splits", spy_best_splits)
    dataset = TrainingDataset(rows, FEATURES, "actual", ["id"], rows)
    curve = dataset.learning_curve(GBTConfig(4, 6, min_leaf=300))
    assert min(row_counts) >= 600
    assert curve.train_rmse[-1] == pytest.approx(
        rmse(collect_dicts(curve.model.predict(rows)))
    )


@pytest.mark.parametrize("weighted", [False, True])
def test_sparse_histograms_store_row_counts_as_small_integers(weighted):
    counts = np.arange(600.0).reshape(20, 30)
    sums = np.array(
        [counts * (0.7 + 0.3j), counts] if weighted else [counts * (0.7 + 1j)]
    )
    sparse = boosting._to_sparse(sums)
    assert sum(part.nbytes for part in sparse) < 0.65 * sums.nbytes
    assert boosting._to_dense(*sparse).tolist() == sums.tolist()


def test_larger_tasks_use_fewer_feature_bundles():
    bin_counts = [2, 3, 5, 9, 17, 33]
    assert [
        len(boosting._select_cheapest_bundles(bin_counts, num_rows))
        for num_rows in (1, 1000, 9000)
    ] == [6, 3, 2]
    last_bins = np.array([bin_counts], "u1").T - 1
    bundles = boosting._select_cheapest_bundles(bin_counts, 9000)
    assert [
        boosting._encode_bundle(last_bins, bundle).item() for bundle in bundles
    ] == [296, 509]
