import pytest

from dockpulse.operators import trees
from dockpulse.operators.trees import (
    GBTConfig,
    TrainingDataset,
    RandomForestConfig,
    EmptyTrainingSetError,
    TreeModel,
    best_round,
    fit,
    next_run,
    stopping_round,
)
from tests.helpers import collect_dicts, collect_tuples
from tests.statistics_by_hand import r2

FEATURES = ["signal", "constant"]


@pytest.fixture
def rows(spark):
    return spark.range(400).selectExpr(
        "id", "id % 10 AS signal", "1 AS constant", "id % 10 * 3 AS actual"
    )


@pytest.mark.parametrize(
    "settings", [RandomForestConfig(max_trees=5), GBTConfig(max_trees=3, row_share=0.8)]
)
def test_model_is_unchanged_by_partitioning_and_save_load(rows, workspace, settings):
    train_df = rows.filter("id < 300")
    test_df = rows.filter("id >= 300")
    model = fit(settings, train_df, FEATURES, "actual", ["id"])
    fit(settings, train_df.repartition(3), FEATURES, "actual", ["id"]).save(
        workspace, "again"
    )
    loaded_model = TreeModel.load(workspace, "again")

    assert r2(collect_dicts(model.predict(test_df))) > 0.95
    assert collect_tuples(model.predict(test_df)) == collect_tuples(
        loaded_model.predict(test_df)
    )
    assert loaded_model.settings == settings
    assert loaded_model.importances() == {"signal": 1, "constant": 0}


def test_min_leaf_is_respected_on_large_datasets(spark):
    large_df = spark.range(24_000).selectExpr(
        "id", "id % 31 AS a", "id % 29 AS b", "id % 27 AS c", "hash(id) % 100 AS actual"
    )
    dataset = TrainingDataset(large_df, ["a", "b", "c"], "actual", ["id"])
    fine_nodes, coarse_nodes = (
        dataset.fit(RandomForestConfig(1, 20, min_leaf, "all")).size()["nodes"]
        for min_leaf in (5, 10)
    )
    assert fine_nodes > 1.5 * coarse_nodes > 24_000 / 10


def test_final_fit_uses_all_training_rows(spark):
    powers_of_two_df = spark.range(40).selectExpr(
        "id", "1 AS constant", "pow(2, id) AS actual"
    )
    model = fit(GBTConfig(patience=1), powers_of_two_df, ["constant"], "actual", ["id"])
    assert model.predict(powers_of_two_df).first().predicted == (2**40 - 1) / 40


@pytest.mark.parametrize(
    ("errors", "outcome"),
    [
        ([9, 8, 8, 8.5, 7, 7], (5, False)),
        ([9, 8, 8, 8.5, 8, 1], (2, True)),
        ([9, 8, 7.9999, 7.9998, 7.9999], (4, True)),
    ],
)
def test_early_stopping_triggers_only_when_patience_is_exhausted(errors, outcome):
    assert best_round(errors, GBTConfig(patience=3)) == outcome


def test_boosting_continues_while_validation_error_improves(rows):
    settings = GBTConfig(max_trees=9, max_depth=1, patience=2)
    assert (
        fit(settings, rows, FEATURES, "actual", ["id"], validation=rows).size()["trees"]
        == 9
    )


def test_next_run_extrapolates_stopping_round_from_smooth_errors():
    errors = [1 + 10 / round_no for round_no in range(1, 1001)]
    rounds, likely_last = next_run(errors[:60], GBTConfig())
    assert likely_last
    assert 240 < stopping_round(errors, GBTConfig()) <= rounds < 700


def test_next_run_doubles_rounds_for_noisy_errors():
    errors = [100 - round_no / 10 + round_no % 2 for round_no in range(240)]
    assert [next_run(errors[:n], GBTConfig()) for n in (60, 240)] == [
        (120, False),
        (480, False),
    ]


def test_model_is_independent_of_rounds_per_run(rows, monkeypatch):
    settings = GBTConfig(max_trees=12, max_depth=1, row_share=0.8, patience=1)
    dataset = TrainingDataset(rows, FEATURES, "actual", ["id"])
    monkeypatch.setattr(trees, "next_run", lambda errors, _: (2 * len(errors), False))
    stepwise_model = dataset.fit(settings)
    monkeypatch.setattr(trees, "next_run", lambda *_: (settings.max_trees, True))
    full_run_model = dataset.fit(settings)
    assert stepwise_model.size()["trees"] > 3
    assert collect_tuples(full_run_model.predict(rows)) == collect_tuples(
        stepwise_model.predict(rows)
    )


def test_learning_curve_stops_early_and_keeps_first_best_round(rows):
    dataset = TrainingDataset(rows, FEATURES, "actual", ["id"], validation=rows)
    curve = dataset.learning_curve(GBTConfig(patience=2, min_gain=0))
    assert curve.train_rmse == curve.validation_rmse == [0, 0, 0]
    assert curve.model.size()["trees"] == 1


def test_predict_resolves_features_by_name_and_rejects_missing_columns(rows, frame):
    model = fit(RandomForestConfig(max_trees=1), rows, FEATURES, "actual", ["id"])
    reordered_df = frame(
        "constant INT, signal DOUBLE", (1, 4.0), (1, None), (1, float("nan"))
    )
    assert [row.predicted for row in model.predict(reordered_df).collect()] == [
        12,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="missing columns: signal"):
        model.predict(reordered_df.drop("signal"))


def test_fit_accepts_single_row_and_rejects_empty_training_set(rows):
    model = fit(GBTConfig(), rows.filter("id = 5"), FEATURES, "actual", ["id"])
    assert model.predict(rows).first().predicted == 15
    with pytest.raises(EmptyTrainingSetError):
        fit(
            GBTConfig(),
            rows.filter("id < 0"),
            FEATURES,
            "actual",
            ["id"],
            validation=rows,
        )
