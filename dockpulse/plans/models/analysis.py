"""End-to-end sensitivity analysis of the best network model, summarised in one report."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.lineage import checkpoint
from dockpulse.operators.sampling import SEED
from dockpulse.operators.trees import GBTConfig, RandomForestConfig, TreeModel
from dockpulse.plans.demand.bias_features import split_by_date
from dockpulse.plans.demand.features import demand_feature_matrix
from dockpulse.plans.models import attribution, sensitivity
from dockpulse.plans.models.network import CANDIDATE_MODELS, train_candidate_models
from dockpulse.plans.models.study import build_evaluation_context
from dockpulse.session import run_concurrently
from dockpulse.settings import DateSplits
from dockpulse.sources.tables import create_literal_df
from dockpulse.sources.workspace import Workspace

TOP_N_FEATURES = 10
NO_FINDINGS_MESSAGE = (
    "No input is critically sensitive, and no level of noise makes the model unstable."
)

type Scores = Mapping[str, float | None]

_REPORT_ENTRY_SCHEMA = """section STRING, place INT, item STRING, score DOUBLE, finding STRING, model STRING,
    test_rows BIGINT, robust BOOLEAN"""


def model_sensitivity_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    splits: DateSplits = DateSplits(),
    seed: int = SEED,
    contenders: Sequence[GBTConfig | RandomForestConfig] = CANDIDATE_MODELS,
) -> DataFrame:
    """Report the best network model's top features, stability under noise and findings.

    Loads the latest model that ``demand_model_training`` saved in ``model_dir``, or trains and
    saves one if ``model_dir`` is not given. Three sections rank the top ten features: by Shapley
    contribution, by permutation importance (drop in R2) and by sensitivity to scaling. A fourth
    gives the correlation between noisy and baseline predictions at each noise percentage.
    """
    workspace = Workspace(spark, out_dir)
    model_workspace = Workspace(spark, model_dir) if model_dir else workspace
    rows = checkpoint(split_by_date(demand_feature_matrix(spark, data_dir), splits))
    if not model_dir:
        train_candidate_models(rows, model_workspace, "best", contenders, seed)
    version = model_workspace.latest_report("best_model")["version"]
    return analyse_model(
        TreeModel.load_version(model_workspace, version), version, rows, workspace, seed
    )


def analyse_model(
    model: TreeModel,
    version: str,
    rows: DataFrame,
    workspace: Workspace,
    seed: int = SEED,
) -> DataFrame:
    """Run every analysis on the full test split, and save the key feature sweep and a JSON report.

    Undefined scores are null, rank last and meet no threshold.
    """
    spark, features = workspace.spark, model.features
    context = build_evaluation_context(model, _prepare_split(rows, "test", features))

    def compute_shapley_importance() -> DataFrame:
        background = _prepare_split(rows, "train", features)
        contributions = attribution.shapley_contributions(
            context, background, seed=seed
        )
        return checkpoint(
            contributions.groupBy("feature").agg(
                F.avg(F.abs("contribution")).alias("size")
            )
        )

    shapley_df, permutation_df, perturbation_df, noise_df, _ = run_concurrently(
        spark,
        compute_shapley_importance,
        lambda: attribution.compute_permutation_importance(context, seed=seed),
        lambda: checkpoint(sensitivity.perturbation_effects(context)),
        lambda: sensitivity.noise_effects(context, seed),
        lambda: workspace.publish("feature_sweep", sensitivity.sweep_effects(context)),
    )
    perturbed_features = sensitivity.most_variable_inputs(context)
    top_features = {
        "shapley": _get_top_features(
            _scores(features, shapley_df.select("feature", "size"))
        ),
        "permutation": _get_top_features(
            _scores(features, permutation_df.select("feature", "permutation_mean"))
        ),
        "sensitivity": _get_top_features(
            _scores(
                perturbed_features, perturbation_df.select("feature", "sensitivity")
            )
        ),
    }
    stability = _scores(
        sensitivity.NOISE_PCT, noise_df.select("noise_pct", "correlation")
    )
    correlations = [value for value in stability.values() if value is not None]
    is_robust = (
        len(correlations) == len(stability)
        and min(correlations) > sensitivity.ROBUST_ABOVE
    )
    findings = sensitivity.sensitivity_findings(
        perturbation_df
    ) + sensitivity.instability_findings(noise_df)
    common_fields = {
        "model": model.settings.family,
        "test_rows": context.size,
        "robust": is_robust,
    }
    workspace.report(
        "sensitivity_analysis",
        {
            "timestamp": datetime.now(UTC).isoformat(),
            "model_version": version,
            **common_fields,
            "leading_inputs": top_features,
            "correlation_by_noise_pct": stability,
            "least_correlation": min(correlations, default=None),
            "findings": findings or [NO_FINDINGS_MESSAGE],
        },
    )
    entries = [
        (
            section,
            rank,
            item,
            score,
            _classify_finding(section, score),
            *common_fields.values(),
        )
        for section, scores in (top_features | {"stability": stability}).items()
        for rank, (item, score) in enumerate(scores.items(), 1)
    ]
    return create_literal_df(spark, entries, _REPORT_ENTRY_SCHEMA)


def _prepare_split(
    rows: DataFrame, split_name: str, features: Sequence[str]
) -> DataFrame:
    """Format a split like the prediction log: an hourly ID, ``actual`` and zero-filled features."""
    return rows.filter(F.col("split_name") == split_name).selectExpr(
        "unix_date(ride_date) * 24L + hour AS prediction_id",
        "double(ride_count) AS actual",
        *(f"coalesce(double({name}), 0D) AS {name}" for name in features),
    )


def _scores(items: Sequence[str | int], scores_df: DataFrame) -> Scores:
    score_by_item = dict(scores_df.collect())
    return {str(item): score_by_item.get(item) for item in items}


def _get_top_features(scores: Scores) -> Scores:
    ranked = sorted(
        scores, key=lambda name: (scores[name] is None, -(scores[name] or 0), name)
    )
    return {name: scores[name] for name in ranked[:TOP_N_FEATURES]}


def _classify_finding(section: str, score: float | None) -> str | None:
    if score is None:
        return None
    if section == "sensitivity" and score > sensitivity.CRITICAL_SENSITIVITY_PCT:
        return "high_sensitivity"
    return (
        "instability"
        if section == "stability" and score < sensitivity.UNSTABLE_BELOW
        else None
    )
