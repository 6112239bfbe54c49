"""Shared setup for model explainability jobs: the fitted model and its evaluation data."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.scores import ErrorMetrics
from dockpulse.operators.lineage import checkpoint_with_metrics
from dockpulse.operators.trees import (
    GBTConfig,
    RandomForestConfig,
    TreeModel,
    build_feature_array,
)
from dockpulse.plans.models.served import call_examples, labelled_calls
from dockpulse.session import get_shuffle_partitions
from dockpulse.settings import DateSplits
from dockpulse.sources.tables import read_table
from dockpulse.sources.workspace import Workspace


class EvaluationContext(NamedTuple):
    """A model and its test rows: ``prediction_id``, the features, ``actual`` and ``baseline``.

    ``baseline`` is the prediction on unperturbed features. ``inputs`` holds the features as one
    array for perturbation: with a column per feature, the generated code for a wide model grows
    too large.
    """

    model: TreeModel
    rows: DataFrame
    size: int
    baseline_mean: float | None
    baseline_r2: float | None
    actual_variance: float | None
    input_variance: dict[str, float | None]


def build_evaluation_context(model: TreeModel, test_df: DataFrame) -> EvaluationContext:
    """Score the test rows once, repartitioning first because each later expands into many rows."""
    repartitioned_df = test_df.repartition(
        get_shuffle_partitions(test_df.sparkSession), "prediction_id"
    )
    scored_df = model.predict(
        repartitioned_df.select("prediction_id", "actual", *model.features), "baseline"
    )
    checkpointed_df, metrics = checkpoint_with_metrics(
        scored_df.withColumn("inputs", build_feature_array(model.features)),
        size=F.count("*"),
        baseline_mean=F.avg("baseline"),
        baseline_r2=ErrorMetrics(predicted="baseline").r2(),
        actual_variance=F.var_pop("actual"),
        variances=F.array(*map(F.var_samp, model.features)),
    )
    variances = dict(zip(model.features, metrics.pop("variances")))
    return EvaluationContext(
        model, checkpointed_df, **metrics, input_variance=variances
    )


def load_training_rows(
    spark: SparkSession, data_dir: str, splits: DateSplits
) -> DataFrame:
    """Load the labelled prediction log records from before the test period."""
    return labelled_calls(
        read_table(spark, data_dir, "prediction_log"), before=splits.test_start
    )


def fit_and_save(
    settings: GBTConfig | RandomForestConfig,
    data_dir: str,
    workspace: Workspace,
    splits: DateSplits,
) -> TreeModel:
    """Fit the demand model and save it so that analysis results are reproducible."""
    model = call_examples(load_training_rows(workspace.spark, data_dir, splits)).fit(
        settings
    )
    model.save(workspace, "demand")
    return model


def build_evaluation_context_from_log(
    settings: GBTConfig | RandomForestConfig,
    data_dir: str,
    workspace: Workspace,
    splits: DateSplits,
) -> EvaluationContext:
    """Fit the demand model and build its context from the test period's labelled records."""
    log_df = read_table(workspace.spark, data_dir, "prediction_log")
    test_df = labelled_calls(log_df, splits.test_start, splits.production_start)
    return build_evaluation_context(
        fit_and_save(settings, data_dir, workspace, splits), test_df
    )
