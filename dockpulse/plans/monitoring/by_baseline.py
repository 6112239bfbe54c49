"""Sensitivity of the drift status to the choice of baseline month."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.drift import counts_by_baseline
from dockpulse.operators.lineage import checkpoint
from dockpulse.plans.demand.features import (
    FEATURES,
    FLAG_FEATURES,
    NUMERIC_FEATURES,
    demand_feature_matrix,
)
from dockpulse.plans.monitoring.assessment import (
    ACTIONS_BY_STATUS,
    DriftAssessment,
    compute_chi_square_results,
    compute_ks_results,
)
from dockpulse.plans.monitoring.baselines import OVERALL_BASELINE_MONTH
from dockpulse.plans.monitoring.daily import rounded_feature_columns
from dockpulse.plans.monitoring.windows import select_drift_windows
from dockpulse.settings import Monitoring
from dockpulse.sources.tables import create_literal_df
from dockpulse.sources.workspace import Workspace

log = logging.getLogger(__name__)

ALL_BASELINE_MONTHS = (OVERALL_BASELINE_MONTH, *range(1, 13))

_VERDICT_SCHEMA = """requested_month INT, baseline_month INT, baseline_rows BIGINT, current_rows BIGINT,
    n_drifted INT, drifted_features STRING, drift_share DOUBLE, dataset_drift BOOLEAN,
    status STRING, action STRING"""


def drift_status_by_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[int] = ALL_BASELINE_MONTHS,
    settings: Monitoring = Monitoring(),
) -> DataFrame:
    """Return the drift status of the network model's features for each requested baseline month.

    Month 0 covers all training data; months with too few rows fall back to it with a warning.
    Per-feature test results are written to a JSON report. The result is empty if there are no
    current rows or no training rows.
    """
    if not set(months) <= set(ALL_BASELINE_MONTHS):
        raise ValueError("months must lie between 0 and 12")
    feature_matrix = checkpoint(demand_feature_matrix(spark, data_dir))
    summary_rows, reports = [], []
    for requested_month, (baseline_month, assessment) in assess_by_baseline(
        feature_matrix, months, settings
    ).items():
        reports.append(
            assessment.report(
                requested_month=requested_month, baseline_month=baseline_month
            )
        )
        if baseline_month != requested_month:
            warning = f"Month {requested_month} has too few training rows; all of training is used."
            log.warning(warning)
            reports[-1]["alerts"].append(warning)
        summary_rows.append(
            (
                requested_month,
                baseline_month,
                assessment.baseline_rows,
                assessment.current_rows,
                len(assessment.drifted_features),
                ",".join(assessment.drifted_features),
                assessment.drift_share,
                assessment.dataset_drift,
                assessment.status,
                ACTIONS_BY_STATUS[assessment.status],
            )
        )
    Workspace(spark, out_dir).report("drift_by_baseline", {"baselines": reports})
    return create_literal_df(spark, summary_rows, _VERDICT_SCHEMA)


def assess_by_baseline(
    feature_matrix: DataFrame,
    months: Sequence[int],
    settings: Monitoring = Monitoring(),
) -> dict[int, tuple[int, DriftAssessment]]:
    """Map each requested month to (baseline month used, assessment). All tests run in one pass."""
    is_current = select_drift_windows(feature_matrix, "ride_date", settings).current
    in_training = F.col("ride_date") < settings.splits.test_start
    features_df = feature_matrix.filter(in_training | is_current).select(
        F.when(in_training, F.month("ride_date")).alias("period"),
        *rounded_feature_columns(),
    )
    row_counts = dict(features_df.groupBy("period").count().collect())
    current_count = row_counts.pop(None, 0)
    if not (current_count and row_counts and months):
        return {}
    eligible_months = {
        month
        for month, count in row_counts.items()
        if count >= settings.min_baseline_rows
    }
    resolved_months = {
        month: month if month in eligible_months else OVERALL_BASELINE_MONTH
        for month in months
    }
    row_counts[OVERALL_BASELINE_MONTH] = sum(row_counts.values())
    assessments = {
        month: DriftAssessment(settings, FEATURES, row_counts[month], current_count)
        for month in resolved_months.values()
    }

    period = F.col("period")
    baseline_months = F.array_intersect(
        F.array(period, F.lit(OVERALL_BASELINE_MONTH)), F.lit(list(assessments))
    )
    row_periods = F.when(period.isNull(), F.array(period)).otherwise(baseline_months)
    features_df = features_df.withColumn("period", F.explode(row_periods))
    numeric_results = compute_ks_results(
        counts_by_baseline(features_df, NUMERIC_FEATURES, list(assessments)), settings
    )
    flag_results = compute_chi_square_results(
        counts_by_baseline(features_df, FLAG_FEATURES, list(assessments)), settings
    )
    for result in numeric_results.unionByName(flag_results).collect():
        assessments[result.period].features.append(result)
    return {
        requested_month: (month, assessments[month])
        for requested_month, month in resolved_months.items()
    }
