"""Weekly training job: train, audit bias, retrain to mitigate it, compare, validate and promote."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.times import at_hour
from dockpulse.operators.columns import union_all
from dockpulse.operators.sampling import SEED
from dockpulse.operators.trees import (
    GBTConfig,
    RandomForestConfig,
    TreeModel,
    load_model_config,
)
from dockpulse.plans.demand.bias_features import (
    BIAS_FEATURES,
    prepare_bias_mitigation,
    split_by_date,
)
from dockpulse.plans.demand.features import (
    FEATURES,
    FLAG_FEATURES,
    NUMERIC_FEATURES,
    demand_feature_matrix,
)
from dockpulse.plans.evaluation.bias import audit_bias
from dockpulse.plans.evaluation.errors import compare_predictions
from dockpulse.plans.models.network import (
    CANDIDATE_MODELS,
    HOUR_KEY,
    build_training_dataset,
    train_candidate_models,
)
from dockpulse.plans.models.registry import decide_promotions, failed_checks
from dockpulse.plans.models.scoring import score_table
from dockpulse.plans.monitoring.baselines import save_baseline
from dockpulse.session import map_concurrently, run_concurrently
from dockpulse.settings import PromotionRules, DateSplits
from dockpulse.sources.tables import LOGGED_FLAG_FEATURES, create_literal_df
from dockpulse.sources.workspace import Workspace

log = logging.getLogger(__name__)

STAGES = ("baseline", "mitigated")

# The registry is keyed by area; this ID represents the model that covers all areas.
NETWORK_AREA_ID = 0

_RUN_SCHEMA = """area_id BIGINT, trained_on DATE, run_id BIGINT, model_version STRING, test_r2 DOUBLE,
    test_mae DOUBLE, baseline_issues INT, mitigated_issues INT"""


def bias_mitigated_retraining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    splits: DateSplits = DateSplits(),
    contenders: Sequence[GBTConfig | RandomForestConfig] = CANDIDATE_MODELS,
    rules: PromotionRules = PromotionRules(),
) -> DataFrame:
    """Run the weekly training job and return the test predictions before and after mitigation."""
    job = WeeklyTrainingJob(Workspace(spark, out_dir), contenders, rules)
    return job.run(demand_feature_matrix(spark, data_dir), splits)


def production_version(workspace: Workspace) -> str | None:
    """Return the production model version, or None if no model is in production."""
    registry = workspace.table("registry")
    if not registry.exists():
        return None
    return (
        registry.read()
        .filter("status = 'production'")
        .agg(F.max("model_version"))
        .first()[0]
    )


@dataclass(frozen=True)
class WeeklyTrainingJob:
    """Weekly training steps. Each reads saved upstream outputs, so it can also run on its own."""

    workspace: Workspace
    contenders: Sequence[GBTConfig | RandomForestConfig] = CANDIDATE_MODELS
    rules: PromotionRules = PromotionRules()
    seed: int = SEED

    def run(
        self, features_df: DataFrame, splits: DateSplits = DateSplits()
    ) -> DataFrame:
        """Run all steps in order."""
        self.prepare(features_df, splits)
        self.train_and_retrain()
        map_concurrently(self.workspace.spark, self.audit, STAGES)
        self.compare()
        self.promote()
        return self.results()

    def prepare(
        self, features_df: DataFrame, splits: DateSplits = DateSplits()
    ) -> None:
        """Split the data by date and save it with the features and weights for both stages."""
        training_df = prepare_bias_mitigation(
            split_by_date(features_df, splits), self.workspace
        )
        self.workspace.publish("training_rows", training_df)

    def train(self) -> None:
        """Train the candidate models and save the best as the baseline."""
        train_candidate_models(
            self._rows(), self.workspace, "baseline", self.contenders, self.seed
        )

    def retrain(self) -> None:
        """Retrain with the baseline's config, adding the bias features and sample weights.

        The training quantiles are saved with the model because those features depend on them.
        """
        self._save_mitigated(
            self._fit_mitigated(load_model_config(self.workspace, "baseline"))
        )

    def train_and_retrain(self) -> None:
        """Fit the ``train`` and ``retrain`` models concurrently and save them.

        Boosting runs many small sequential jobs that leave most cores idle. The mitigated GBT model
        is therefore fitted speculatively during model selection, and discarded if another model
        family is selected.
        """

        def try_fit_mitigated(settings: GBTConfig) -> TreeModel | None:
            try:
                return self._fit_mitigated(settings)
            except (Py4JJavaError, PySparkException):
                log.exception("could not boost the mitigated model beside the baseline")
                return None

        gbt_tasks = (
            partial(try_fit_mitigated, config)
            for config in self.contenders
            if isinstance(config, GBTConfig)
        )
        _, *fitted_models = run_concurrently(
            self.workspace.spark, self.train, *gbt_tasks
        )
        models_by_config = {model.settings: model for model in fitted_models if model}
        settings = load_model_config(self.workspace, "baseline")
        self._save_mitigated(
            models_by_config.get(settings) or self._fit_mitigated(settings)
        )

    def audit(self, stage: str) -> None:
        """Save a stage's test predictions, bias report and metrics."""
        model = TreeModel.load(self.workspace, stage)
        predictions_df = model.predict(
            self._rows().filter("split_name = 'test'")
        ).select(
            *HOUR_KEY,
            at_hour("ride_date", F.col("hour")).alias("target_hour"),
            *LOGGED_FLAG_FEATURES,
            F.col("ride_count").alias("actual"),
            "predicted",
        )
        predictions_df = self.workspace.publish(f"{stage}_predictions", predictions_df)
        _, issue_count = audit_bias(predictions_df, self.workspace, f"{stage}_bias")
        metrics = score_table(predictions_df, []).first().asDict()
        self.workspace.report(
            f"{stage}_scores", {**metrics, "bias_issues": issue_count}
        )

    def compare(self) -> None:
        """Report how mitigation changed the metrics and the number of bias issues."""
        baseline_df = self._predictions("baseline").selectExpr(
            *HOUR_KEY, "predicted AS baseline_predicted"
        )
        joined_df = self._predictions("mitigated").join(baseline_df, list(HOUR_KEY))
        issues = {stage: self._scores(stage)["bias_issues"] for stage in STAGES}
        reduction = issues["baseline"] - issues["mitigated"]
        reduction_pct = (
            100 * reduction / issues["baseline"] if issues["baseline"] else None
        )
        issues |= {"reduction": reduction, "reduction_pct": reduction_pct}
        compare_predictions(joined_df, self.workspace, bias_issues=issues)

    def promote(self) -> None:
        """Register the model if it passes validation; save a monitoring baseline if promoted."""
        if self.validate() and self.register():
            self.save_monitoring_baseline()

    def validate(self) -> bool:
        """Return whether the mitigated model passes validation, and report any failed checks."""
        failures = self._as_run(run_id=0).select(failed_checks(self.rules)).first()[0]
        reasons = failures.split(",") if failures else []
        self.workspace.report(
            "validation", {"passed": not failures, "failed_checks": reasons}
        )
        if failures:
            log.warning(
                "the model is not promoted; it failed the checks of %s", failures
            )
        return not failures

    def register(self) -> bool:
        """Register the mitigated model idempotently and return whether it is now in production."""
        registry = self.workspace.table("registry")
        runs_df = self._as_run(run_id=registry.version.number + 1)
        if registry.exists():
            existing_df = registry.read().select(*runs_df.columns)
            runs_df = existing_df.unionByName(
                runs_df.join(existing_df, "model_version", "left_anti")
            )
        registry.write(decide_promotions(runs_df, self.rules))
        return production_version(self.workspace) == self._model_version()

    def save_monitoring_baseline(self) -> None:
        """Save a drift baseline from the non-test rows and the mitigated model's predictions."""
        model = TreeModel.load(self.workspace, "mitigated")
        scored_df = model.predict(self._rows().filter("split_name != 'test'"))
        numeric_cols = (*NUMERIC_FEATURES, "ride_count", "predicted")
        version = self._model_version()
        save_baseline(
            scored_df,
            "ride_date",
            self.workspace,
            numeric_cols,
            FLAG_FEATURES,
            model=version,
        )

    def results(self) -> DataFrame:
        """Return both stages' test predictions with their metrics and the validation result."""
        passed = self.workspace.latest_report("validation")["passed"]

        def get_stage_results(stage: str) -> DataFrame:
            metrics = self._scores(stage)
            return self._predictions(stage).select(
                F.lit(stage).alias("stage"),
                *HOUR_KEY,
                "actual",
                "predicted",
                F.lit(metrics["r2"]).cast("double").alias("test_r2"),
                F.lit(metrics["mae"]).cast("double").alias("test_mae"),
                F.lit(metrics["bias_issues"]).alias("bias_issues"),
                F.lit(passed).alias("passed"),
            )

        return union_all(map(get_stage_results, STAGES))

    def _fit_mitigated(self, settings: GBTConfig | RandomForestConfig) -> TreeModel:
        features = (*FEATURES, *BIAS_FEATURES)
        return build_training_dataset(self._rows(), features, "weight", self.seed).fit(
            settings
        )

    def _save_mitigated(self, model: TreeModel) -> None:
        quantiles = self.workspace.latest_report("training_quantiles")
        model.save(self.workspace, "mitigated", training_quantiles=quantiles)

    def _rows(self) -> DataFrame:
        return self.workspace.table("training_rows").read()

    def _predictions(self, stage: str) -> DataFrame:
        return self.workspace.table(f"{stage}_predictions").read()

    def _scores(self, stage: str) -> dict:
        return self.workspace.latest_report(f"{stage}_scores")

    def _model_version(self) -> str:
        return self.workspace.latest_report("mitigated_model")["version"]

    def _as_run(self, run_id: int) -> DataFrame:
        baseline_metrics, mitigated_metrics = map(self._scores, STAGES)
        run = (
            NETWORK_AREA_ID,
            datetime.now(UTC).date(),
            run_id,
            self._model_version(),
            mitigated_metrics["r2"],
            mitigated_metrics["mae"],
            baseline_metrics["bias_issues"],
            mitigated_metrics["bias_issues"],
        )
        return create_literal_df(self.workspace.spark, [run], _RUN_SCHEMA)
