"""Drift monitoring for the network model promoted to production by the weekly training job."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators.lineage import checkpoint
from dockpulse.operators.trees import (
    GBTConfig,
    RandomForestConfig,
    TreeModel,
    load_model_card,
)
from dockpulse.plans.demand.bias_features import TrainingQuantiles, build_bias_features
from dockpulse.plans.demand.features import (
    FLAG_FEATURES,
    NUMERIC_FEATURES,
    demand_feature_matrix,
)
from dockpulse.plans.models.network import CANDIDATE_MODELS
from dockpulse.plans.models.weekly import (
    NETWORK_AREA_ID,
    WeeklyTrainingJob,
    production_version,
)
from dockpulse.plans.monitoring.assessment import assess_drift
from dockpulse.plans.monitoring.baselines import load_baseline_rows
from dockpulse.plans.monitoring.retraining import request_retraining
from dockpulse.plans.monitoring.windows import select_drift_windows
from dockpulse.settings import Monitoring, RetrainingLimits
from dockpulse.sources.tables import create_literal_df
from dockpulse.sources.workspace import Workspace

_VERDICT_SCHEMA = """baseline_month INT, baseline_rows BIGINT, current_rows BIGINT, drift_share DOUBLE,
    drifted_features STRING, prediction_severity STRING, status STRING, decision STRING"""


def production_model_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Monitoring = Monitoring(),
    limits: RetrainingLimits = RetrainingLimits(),
    contenders: Sequence[GBTConfig | RandomForestConfig] = CANDIDATE_MODELS,
) -> DataFrame:
    """Check the latest month for drift from the production baseline and decide whether to retrain.

    ``out_dir`` is the weekly training job's output directory. That job runs first if no model has
    been promoted yet.
    """
    workspace = Workspace(spark, out_dir)
    features_df = checkpoint(demand_feature_matrix(spark, data_dir))
    if production_version(workspace) is None:
        WeeklyTrainingJob(workspace, contenders).run(features_df, settings.splits)
    return check_production_model(features_df, workspace, settings, limits)


def check_production_model(
    features_df: DataFrame,
    workspace: Workspace,
    settings: Monitoring = Monitoring(),
    limits: RetrainingLimits = RetrainingLimits(),
) -> DataFrame:
    """Write a drift report and return one summary row, or no rows if no model is in production.

    Accuracy is not compared because the baseline is training data, which would overstate it.
    """
    version = production_version(workspace)
    if version is None:
        return create_literal_df(workspace.spark, [], _VERDICT_SCHEMA)

    windows = select_drift_windows(features_df, "ride_date", settings)
    baseline_df, baseline_month = load_baseline_rows(workspace, windows.wanted_month)
    quantiles = TrainingQuantiles(
        **load_model_card(workspace, version)["training_quantiles"]
    )
    current_df = features_df.filter(windows.current).withColumns(
        build_bias_features(quantiles)
    )
    current_df = TreeModel.load_version(workspace, version).predict(current_df)
    assessment = assess_drift(
        baseline_df, current_df, NUMERIC_FEATURES, FLAG_FEATURES, settings
    )

    decision = "none"
    if assessment.status == "CRITICAL":
        now = datetime.now(UTC).replace(tzinfo=None)
        decision = request_retraining(workspace, NETWORK_AREA_ID, now, limits)
    assessment.publish(
        workspace, baseline_month=baseline_month, model=version, decision=decision
    )
    summary_row = (
        baseline_month,
        assessment.baseline_rows,
        assessment.current_rows,
        assessment.drift_share,
        ",".join(assessment.drifted_features),
        assessment.prediction_severity,
        assessment.status,
        decision,
    )
    return create_literal_df(workspace.spark, [summary_row], _VERDICT_SCHEMA)
