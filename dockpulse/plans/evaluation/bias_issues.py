"""Comparison of bias audit findings before and after mitigation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.lineage import checkpoint_with_metrics
from dockpulse.plans.evaluation.bias import (
    compute_slice_metrics,
    flag_biased_dimensions,
)
from dockpulse.plans.predictions import scored_predictions
from dockpulse.session import map_concurrently
from dockpulse.sources.tables import read_table
from dockpulse.sources.workspace import Workspace

# Prediction column for each stage.
STAGE_PREDICTIONS = {"baseline": "baseline_predicted", "mitigated": "predicted"}


def bias_issue_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Identify resolved, remaining and new bias issues after mitigation and write a JSON report.

    Both models are audited on the same rows: those with a label and both predictions. Each output
    row includes the absolute and percentage reduction in flagged dimensions. The reduction is
    negative if mitigation added issues; the percentage is 0 if the baseline had none.
    """
    log = read_table(spark, data_dir, "prediction_log")
    scored = scored_predictions(log.filter("baseline_predicted IS NOT NULL"))
    outcomes, totals = checkpoint_with_metrics(
        classify_issue_outcomes(scored),
        baseline_issues=F.count_if("baseline_flagged"),
        mitigated_issues=F.count_if("mitigated_flagged"),
    )
    before = totals["baseline_issues"]
    after = totals["mitigated_issues"]
    summary = {
        "baseline_issues": before,
        "mitigated_issues": after,
        "reduction": before - after,
        "reduction_pct": 100 * (before - after) / before if before else 0.0,
    }
    dimensions = [row.asDict() for row in sorted(outcomes.collect())]
    Workspace(spark, out_dir).report(
        "bias_issues", {**summary, "dimensions": dimensions}
    )
    return outcomes.withColumns({name: F.lit(value) for name, value in summary.items()})


def classify_issue_outcomes(scored: DataFrame) -> DataFrame:
    """Compare baseline and mitigated MAE variation per dimension and classify the outcome."""

    def audit_stage(stage: str) -> DataFrame:
        slices = compute_slice_metrics(
            scored.withColumn("predicted", F.col(STAGE_PREDICTIONS[stage]))
        )
        return flag_biased_dimensions(slices).selectExpr(
            "dimension", f"mae_cv AS {stage}_cv", f"flagged AS {stage}_flagged"
        )

    baseline, mitigated = map_concurrently(
        scored.sparkSession, audit_stage, STAGE_PREDICTIONS
    )
    return baseline.join(mitigated, "dimension").selectExpr(
        "dimension",
        "baseline_cv",
        "mitigated_cv",
        "baseline_flagged",
        "mitigated_flagged",
        """CASE WHEN baseline_flagged AND mitigated_flagged THEN 'remains'
                WHEN baseline_flagged THEN 'resolved'
                WHEN mitigated_flagged THEN 'new'
                ELSE 'none' END AS outcome""",
    )
