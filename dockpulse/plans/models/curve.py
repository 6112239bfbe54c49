"""Learning curves and early stopping for the gradient-boosted network model."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators.sampling import SEED
from dockpulse.operators.trees import (
    GBTConfig,
    LearningCurve,
    TreeModel,
    get_fit_parallelism,
)
from dockpulse.plans.demand.bias_features import split_by_date
from dockpulse.plans.demand.features import demand_feature_matrix
from dockpulse.plans.models.network import NETWORK_GBT_CONFIG, build_training_dataset
from dockpulse.plans.models.scoring import error_percentiles, score_table
from dockpulse.session import map_concurrently
from dockpulse.settings import DateSplits
from dockpulse.sources.tables import create_literal_df
from dockpulse.sources.workspace import Workspace

HIGH_PATIENCE_GBT_CONFIG = replace(NETWORK_GBT_CONFIG, patience=50, min_gain=0.0)

_SPLITS = ("train", "validation", "test")
_TEST_ERROR_METRICS = ("mae", "median_error", "p90_error", "p95_error", "max_error")
_ROUND_SCHEMA = """round_no INT, train_rmse DOUBLE, validation_rmse DOUBLE, is_best BOOLEAN,
    train_rows BIGINT, validation_rows BIGINT, test_rows BIGINT, test_mae DOUBLE,
    median_error DOUBLE, p90_error DOUBLE, p95_error DOUBLE, max_error DOUBLE"""


def boosted_training_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    splits: DateSplits = DateSplits(),
    seed: int = SEED,
    model: GBTConfig = HIGH_PATIENCE_GBT_CONFIG,
    grid: Sequence[GBTConfig] = (),
) -> DataFrame:
    """Train the boosted network model with early stopping and return the errors for each round.

    The result has one row per round up to ``max_trees``, with null RMSEs after training stops, and
    is empty if any split is empty. The model from the earliest round with the lowest validation
    error is saved, and its absolute test error statistics are repeated on every row. If given,
    ``grid`` overrides ``model`` and the candidate with the lowest validation MAE is reported.
    """
    features_df = split_by_date(demand_feature_matrix(spark, data_dir), splits)
    return compute_boosting_curve(
        features_df, Workspace(spark, out_dir), grid or [model], seed
    )


def compute_boosting_curve(
    df: DataFrame,
    workspace: Workspace,
    candidates: Sequence[GBTConfig],
    seed: int = SEED,
) -> DataFrame:
    """Return the learning curve of the best candidate, choosing the first on a tie.

    Only the selected candidate is evaluated on the test split.
    """
    spark = workspace.spark
    split_sizes = dict(df.groupBy("split_name").count().collect())
    if len(split_sizes) < len(_SPLITS):
        return create_literal_df(spark, [], _ROUND_SCHEMA)
    dataset = build_training_dataset(df, seed=seed)

    def evaluate_split(model: TreeModel, split_name: str) -> dict:
        split_df = df.filter(df.split_name == split_name).withColumnRenamed(
            "ride_count", "actual"
        )
        # With only one row per hour, the built-in percentile functions are safe to use.
        return (
            score_table(model.predict(split_df), [], *error_percentiles())
            .first()
            .asDict()
        )

    def run_trial(config: GBTConfig) -> tuple[LearningCurve, dict]:
        curve = dataset.learning_curve(config)
        return curve, evaluate_split(curve.model, "validation")

    trials = map_concurrently(
        spark, run_trial, candidates, get_fit_parallelism(spark, split_sizes["train"])
    )
    (model, train_rmse, validation_rmse), validation_metrics = min(
        trials, key=lambda trial: trial[1]["mae"]
    )
    best_round = model.size()["trees"]
    test_metrics = evaluate_split(model, "test")
    workspace.report(
        "training_curve",
        {
            "model_version": model.save(workspace, "boosted_network"),
            "settings": asdict(model.settings),
            "best_round": best_round,
            "last_round": len(validation_rmse),
            "train": evaluate_split(model, "train"),
            "validation": validation_metrics,
            "test": test_metrics,
            "candidates": [
                asdict(curve.model.settings) | {"validation_mae": trial_metrics["mae"]}
                for curve, trial_metrics in trials
            ],
        },
    )
    rounds = zip_longest(
        range(1, model.settings.max_trees + 1), train_rmse, validation_rmse
    )
    common_fields = [split_sizes[name] for name in _SPLITS] + [
        test_metrics[name] for name in _TEST_ERROR_METRICS
    ]
    rows = [
        (round_no, *errors, round_no == best_round, *common_fields)
        for round_no, *errors in rounds
    ]
    return create_literal_df(spark, rows, _ROUND_SCHEMA)
