"""Drift assessment: test current data against a baseline and recommend whether to retrain."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dockpulse.operators.drift import category_tests, kolmogorov_smirnov, paired_counts
from dockpulse.operators.lineage import checkpoint_with_metrics
from dockpulse.plans.monitoring.monthly import drifted, compute_model_drift
from dockpulse.session import map_concurrently
from dockpulse.settings import Monitoring
from dockpulse.sources.workspace import Workspace

log = logging.getLogger(__name__)

CURRENT_PERIOD = "current"
FEATURES_PER_ALERT = 5
ACTIONS_BY_STATUS = {"CRITICAL": "retrain", "WARNING": "monitor", "HEALTHY": "none"}


class NoDriftResultsError(RuntimeError):
    """Raised when there are rows to compare but every test failed or lacked required columns."""


@dataclass
class DriftAssessment:
    """Drift test results, one row per feature, and the status and alerts derived from them."""

    settings: Monitoring
    planned: tuple[str, ...]
    baseline_rows: int
    current_rows: int
    features: list[Row] = field(default_factory=list)
    model: dict[str, Any] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)

    @property
    def drifted_features(self) -> list[str]:
        return sorted(result.feature for result in self.features if result.drifted)

    @property
    def drift_share(self) -> float:
        return len(self.drifted_features) / max(len(self.planned), 1)

    @property
    def dataset_drift(self) -> bool:
        return self.drift_share >= self.settings.drift_share.warning

    @property
    def untested_features(self) -> list[str]:
        return sorted(set(self.planned) - {result.feature for result in self.features})

    @property
    def prediction_severity(self) -> str:
        return self.model.get("prediction_severity", "none")

    @property
    def degraded(self) -> bool:
        return self.model.get("degraded", False)

    @property
    def status(self) -> str:
        thresholds = self.settings.drift_share
        severity = self.prediction_severity
        if (
            self.drift_share >= thresholds.critical
            or severity == "major"
            or self.degraded
        ):
            return "CRITICAL"
        too_many_drifted = (
            len(self.drifted_features) >= self.settings.drifted_features_to_warn
        )
        if (
            self.drift_share >= thresholds.warning
            or too_many_drifted
            or severity == "minor"
            or self.errors
        ):
            return "WARNING"
        return "HEALTHY"

    def alerts(self) -> list[str]:
        """Return alert messages for the on-call engineer."""
        messages = [
            f"The {name} test failed: {error}" for name, error in self.errors.items()
        ]
        if self.current_rows < self.settings.min_current_rows:
            messages.append(
                f"Only {self.current_rows} current rows; the tests are unreliable."
            )
        if untested := self.untested_features:
            messages.append(
                f"{len(untested)} of {len(self.planned)} features were not tested."
            )
        if drifted_cols := self.drifted_features:
            names = ", ".join(drifted_cols[:FEATURES_PER_ALERT])
            if len(drifted_cols) > FEATURES_PER_ALERT:
                names += f" and {len(drifted_cols) - FEATURES_PER_ALERT} more"
            messages.append(
                f"{len(drifted_cols)} of {len(self.planned)} features drifted: {names}."
            )
        if self.prediction_severity != "none":
            messages.append(f"Predictions show a {self.prediction_severity} shift.")
        if self.degraded:
            baseline_mae = self.model["baseline_mae"]
            current_mae = self.model["current_mae"]
            messages.append(
                f"Accuracy has decayed; the MAE went from {baseline_mae:.1f} to {current_mae:.1f}."
            )
        return messages

    def publish(self, workspace: Workspace, **context: Any) -> None:
        """Write the report, then raise if there were rows to compare but no test results."""
        workspace.report("drift", self.report(**context))
        if (
            self.baseline_rows
            and self.current_rows
            and not (self.features or self.model)
        ):
            raise NoDriftResultsError(" ".join(self.alerts()))

    def report(self, injected: bool = False, **context: Any) -> dict[str, Any]:
        """Build a report in the drift feed's schema. Injected drift never recommends retraining."""
        now = datetime.now(UTC)
        action = ACTIONS_BY_STATUS[self.status]
        feature_details = {
            result.feature: {
                "drift_detected": result.drifted,
                "drift_score": result.p_value,
                "statistic": result.statistic,
                "stattest_name": result.test_name,
                "stattest_threshold": self.settings.significance,
            }
            for result in sorted(self.features, key=lambda result: result.feature)
        }
        return {
            "timestamp": now.isoformat(),
            "report_date": f"{now:%Y%m%d}",
            "overall_status": self.status,
            "recommended_action": (
                "monitor" if injected and action == "retrain" else action
            ),
            "alerts": self.alerts(),
            "context": {
                "demo_mode": injected,
                "drift_injected": injected,
                "baseline_rows": self.baseline_rows,
                "current_rows": self.current_rows,
                **context,
            },
            "data_drift": {
                "dataset_drift": self.dataset_drift,
                "drift_share": self.drift_share,
                "n_drifted_features": len(self.drifted_features),
                "untested_features": self.untested_features,
                "feature_details": feature_details,
            },
            "prediction_drift": {"drift_detected": self.prediction_severity != "none"},
            "model": self.model,
            "errors": self.errors,
        }


def assess_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    numeric_cols: Sequence[str],
    flag_cols: Sequence[str],
    settings: Monitoring = Monitoring(),
) -> DriftAssessment:
    """Run drift tests on the features, ``predicted`` and ``actual``, where both inputs have them.

    A test that raises is recorded as an error and the others still run, but the status cannot be
    HEALTHY. The drift share's denominator includes all requested features, tested or not.
    """
    requested_features = (*numeric_cols, *flag_cols)
    common_cols = set(baseline_df.columns) & set(current_df.columns)
    numeric_cols, flag_cols, output_cols = (
        [name for name in names if name in common_cols]
        for names in (numeric_cols, flag_cols, ("predicted", "actual"))
    )
    compared_cols = [*numeric_cols, *flag_cols, *output_cols]
    combined_df, row_counts = checkpoint_with_metrics(
        current_df.select(
            *compared_cols, F.lit(CURRENT_PERIOD).alias("period")
        ).unionByName(baseline_df.select(*compared_cols), allowMissingColumns=True),
        baseline_rows=F.expr("count_if(period IS NULL)"),
        current_rows=F.count("period"),
    )
    assessment = DriftAssessment(settings, requested_features, **row_counts)
    if assessment.current_rows < settings.min_current_rows:
        log.warning("only %d current rows to test for drift", assessment.current_rows)
    if not all(row_counts.values()):
        return assessment

    tests = {}
    if numeric_cols:
        tests["numeric"] = lambda: run_numeric_drift_tests(
            combined_df, numeric_cols, settings
        )
    if flag_cols:
        tests["categorical"] = lambda: run_flag_drift_tests(
            combined_df, flag_cols, settings
        )
    if "predicted" in output_cols:
        label = (
            F.col("actual") if "actual" in output_cols else F.lit(None).cast("double")
        )
        tests["model"] = lambda: compute_model_drift(
            combined_df.withColumn("actual", label), settings
        )

    def try_run_test(name: str) -> list[Row]:
        try:
            return tests[name]().drop("period").collect()
        except (Py4JJavaError, PySparkException) as error:
            log.exception("the %s drift test failed", name)
            assessment.errors[name] = str(error).splitlines()[0]
            return []

    results = dict(
        zip(tests, map_concurrently(combined_df.sparkSession, try_run_test, tests))
    )
    assessment.features = results.get("numeric", []) + results.get("categorical", [])
    if results.get("model"):
        assessment.model = results["model"][0].asDict()
    return assessment


def run_numeric_drift_tests(
    df: DataFrame, features: Sequence[str], settings: Monitoring
) -> DataFrame:
    """Run Kolmogorov-Smirnov tests of current rows against baseline rows (null ``period``)."""
    return compute_ks_results(
        paired_counts(df, features, [CURRENT_PERIOD]), settings
    ).drop("period")


def run_flag_drift_tests(
    df: DataFrame, features: Sequence[str], settings: Monitoring
) -> DataFrame:
    """Run chi-square tests of current rows against baseline rows (null ``period``)."""
    return compute_chi_square_results(
        paired_counts(df, features, [CURRENT_PERIOD]), settings
    ).drop("period")


def compute_ks_results(counts_df: DataFrame, settings: Monitoring) -> DataFrame:
    """Compute Kolmogorov-Smirnov test results per period and feature from paired counts."""
    return _format_test_results(kolmogorov_smirnov(counts_df), "ks", settings)


def compute_chi_square_results(counts_df: DataFrame, settings: Monitoring) -> DataFrame:
    """Compute chi-square test results per period and feature from paired counts."""
    results_df = category_tests(counts_df).withColumnRenamed("chi_square", "statistic")
    return _format_test_results(results_df, "chisquare", settings)


def _format_test_results(
    results_df: DataFrame, test_name: str, settings: Monitoring
) -> DataFrame:
    return results_df.select(
        "period",
        "feature",
        F.lit(test_name).alias("test_name"),
        "n_baseline",
        "n_current",
        "statistic",
        "p_value",
        drifted(settings).alias("drifted"),
    )
