"""Training and evaluation of network-wide hourly demand models."""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.scores import ErrorMetrics
from dockpulse.operators.columns import union_all
from dockpulse.operators.lineage import checkpoint
from dockpulse.operators.sampling import SEED, random_order, ordered_train_test_split
from dockpulse.operators.trees import (
    GBTConfig,
    TrainingDataset,
    RandomForestConfig,
    TreeModel,
    fit,
)
from dockpulse.plans.demand.bias_features import split_by_date
from dockpulse.plans.demand.features import FEATURES, demand_feature_matrix
from dockpulse.plans.models.scoring import error_percentiles, score_table, with_scores
from dockpulse.session import map_concurrently
from dockpulse.settings import DateSplits
from dockpulse.sources.workspace import Workspace

log = logging.getLogger(__name__)

HOUR_KEY = ("ride_date", "hour")
NETWORK_GBT_CONFIG = GBTConfig(max_depth=8, row_share=0.8, feature_share=0.9)
CANDIDATE_MODELS = (NETWORK_GBT_CONFIG, RandomForestConfig())

# Supported model selection metrics: 1 if higher is better, -1 if lower is better.
SELECTION_SIGNS = {"r2": 1, "mae": -1, "rmse": -1, "mape": -1}


def demand_model_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    splits: DateSplits = DateSplits(),
    seed: int = SEED,
    select_by: str = "r2",
    boosted: GBTConfig = NETWORK_GBT_CONFIG,
    forest: RandomForestConfig = RandomForestConfig(),
) -> DataFrame:
    """Train candidate models on a date split, save the best, and return all test predictions."""
    split_df = checkpoint(split_by_date(demand_feature_matrix(spark, data_dir), splits))
    workspace = Workspace(spark, out_dir)
    return train_candidate_models(
        split_df, workspace, "best", (boosted, forest), seed, select_by
    )


def demand_holdout_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    model: GBTConfig | RandomForestConfig = NETWORK_GBT_CONFIG,
) -> DataFrame:
    """Evaluate on two holdouts: a random 20% of all hours and the last 20% of hours with rides."""
    workspace = Workspace(spark, out_dir)
    features_df = checkpoint(demand_feature_matrix(spark, data_dir))
    holdouts = {
        "random": (features_df, random_order(HOUR_KEY, seed)),
        "busy_hours": (features_df.filter("ride_count > 0"), HOUR_KEY),
    }

    def evaluate_holdout(name: str) -> DataFrame:
        split_df = ordered_train_test_split(*holdouts[name], train_share=0.8)
        train_df = split_df.filter("is_train")
        test_df = split_df.filter("NOT is_train")
        fitted_model = fit(model, train_df, FEATURES, "ride_count", HOUR_KEY, seed=seed)
        fitted_model.save(workspace, name)
        predictions_df = workspace.publish(
            f"{name}_predictions", fitted_model.predict(test_df)
        )
        train_count, train_mean = train_df.agg(
            F.count("*"), F.avg("ride_count")
        ).first()
        metrics = ErrorMetrics("ride_count")
        return predictions_df.agg(
            F.lit(name).alias("holdout"),
            F.lit(train_count).cast("long").alias("train_rows"),
            F.count("*").alias("test_rows"),
            metrics.mae().alias("test_mae"),
            metrics.rmse().alias("test_rmse"),
            metrics.r2().alias("test_r2"),
            ErrorMetrics("ride_count", F.lit(train_mean)).rmse().alias("mean_rmse"),
        )

    return union_all(map_concurrently(spark, evaluate_holdout, holdouts))


def build_training_dataset(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    weight: str | None = None,
    seed: int = SEED,
) -> TrainingDataset:
    """Build the training dataset. The validation split is used only for GBT early stopping."""
    train_df, validation_df = (
        rows.filter(F.col("split_name") == name) for name in ("train", "validation")
    )
    return TrainingDataset(
        train_df, features, "ride_count", HOUR_KEY, validation_df, weight, seed
    )


def train_candidate_models(
    rows: DataFrame,
    workspace: Workspace,
    name: str,
    contenders: Sequence[GBTConfig | RandomForestConfig] = CANDIDATE_MODELS,
    seed: int = SEED,
    select_by: str = "r2",
) -> DataFrame:
    """Fit one model per family, report metrics and save the best on the test split as ``name``.

    Models that fail to fit are reported and skipped. Ties go to the first candidate listed.
    """
    if select_by not in SELECTION_SIGNS:
        raise ValueError(f"select_by must be one of {', '.join(SELECTION_SIGNS)}")
    report = {config.family: {"settings": asdict(config)} for config in contenders}
    dataset = build_training_dataset(rows, seed=seed)

    def try_fit(config: GBTConfig | RandomForestConfig) -> TreeModel | None:
        try:
            return dataset.fit(config)
        except (Py4JJavaError, PySparkException) as error:
            log.exception("could not fit the %s model", config.family)
            report[config.family]["error"] = str(error).splitlines()[0]
            return None

    fitted_models = filter(None, map_concurrently(workspace.spark, try_fit, contenders))
    models = {model.settings.family: model for model in fitted_models}
    if not models:
        raise RuntimeError(f"no model could be fitted: {report}")

    predictions_df = checkpoint(
        union_all(
            model.predict(rows).selectExpr(
                f"'{family}' AS model",
                "split_name",
                *HOUR_KEY,
                "ride_count AS actual",
                "predicted",
            )
            for family, model in models.items()
        )
    )
    selection_scores = dict.fromkeys(models, -math.inf)
    for family, model in models.items():
        report[family]["fitted"] = model.size()
    # With one row per hour, the data is small enough for the built-in percentile functions.
    for row in score_table(
        predictions_df, ["model", "split_name"], *error_percentiles()
    ).collect():
        report[row.model][row.split_name] = row.asDict()
        if row.split_name == "test" and row[select_by] is not None:
            selection_scores[row.model] = SELECTION_SIGNS[select_by] * row[select_by]
    best_family = max(models, key=selection_scores.get)
    models[best_family].save(workspace, name)
    workspace.report("training", {"best": best_family, "models": report})

    test_predictions_df = predictions_df.filter("split_name = 'test'").drop(
        "split_name"
    )
    scored_df = with_scores(test_predictions_df, "model", "test", ["r2", "mae"])
    return scored_df.withColumn("is_best", F.col("model") == best_family)
