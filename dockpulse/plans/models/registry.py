"""Model registry: ranking, validation and promotion of training runs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.operators.duplicates import deduplicate
from dockpulse.operators.joins import skew_safe_join
from dockpulse.operators.ordering import add_group_row_number
from dockpulse.settings import PromotionRules
from dockpulse.sources.tables import read_table
from dockpulse.sources.workspace import Workspace

_TRAINING_KEY = ["area_id", "trained_on"]
_ERROR_METRICS = ("mae", "rmse", "mape")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by MAE per area and training date, flag the best R2 and scale errors to 0..1."""
    runs_df = read_table(spark, data_dir, "model_runs").dropna(
        subset=["test_r2", "test_mae"]
    )
    group_stats_df = runs_df.groupBy(*_TRAINING_KEY).agg(
        F.expr("min_by(run_id, struct(0 - test_r2, run_id)) AS best_run"),
        *(
            F.max(f"test_{metric}").alias(f"worst_{metric}")
            for metric in _ERROR_METRICS
        ),
    )
    ranked_df = add_group_row_number(
        runs_df, _TRAINING_KEY, ["test_mae", "run_id"], "mae_place"
    )
    return skew_safe_join(ranked_df, group_stats_df, _TRAINING_KEY).selectExpr(
        "run_id",
        *_TRAINING_KEY,
        "model_type",
        "int(mae_place) AS mae_place",
        "run_id = best_run AS is_best",
        *(f"""CASE WHEN worst_{metric} > 0 THEN 1 - test_{metric} / worst_{metric}
                     WHEN test_{metric} IS NOT NULL THEN 0
                END AS {metric}_score""" for metric in _ERROR_METRICS),
    )


def model_promotion_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: PromotionRules = PromotionRules(),
) -> DataFrame:
    """Replay validation, versioning and promotion for the best run per area and training date.

    The registry is saved with every version's metrics and each area's production version.
    """
    runs_df = read_table(spark, data_dir, "model_runs")
    sortable_df = runs_df.selectExpr(
        "*", "test_r2 IS NULL AS unscored", "0 - test_r2 AS shortfall"
    )
    best_runs_df = deduplicate(
        sortable_df, _TRAINING_KEY, ["unscored", "shortfall", "run_id"]
    )
    decisions_df = decide_promotions(best_runs_df.select(*runs_df.columns), rules)
    registry_df = Workspace(spark, out_dir).publish("registry", decisions_df)
    return registry_df.select(
        *_TRAINING_KEY, "run_id", "failed_checks", "version", "reason", "status"
    )


def failed_checks(rules: PromotionRules) -> Column:
    """Return a run's failed checks as a comma-separated string. A null metric fails its check."""
    checks = {
        "r2": F.col("test_r2") >= rules.min_r2,
        "mae": F.col("test_mae") <= rules.max_mae,
        "bias": F.expr("mitigated_issues - baseline_issues") <= rules.max_added_issues,
    }
    return F.concat_ws(
        ",", *(F.when(~cond.eqNullSafe(True), name) for name, cond in checks.items())
    )


def decide_promotions(
    runs_df: DataFrame, rules: PromotionRules = PromotionRules()
) -> DataFrame:
    """Evaluate each area's runs chronologically, comparing each with the last promoted run.

    There is one run per area and training date, which bounds the size of the collected list.
    """

    def append_if_promoted(acc: Column, run: Column) -> Column:
        is_promoted = (run["failed_checks"] == "") & _promotion_reason(
            run, acc, rules
        ).isNotNull()
        return F.when(is_promoted, F.concat(acc, F.array(run))).otherwise(acc)

    area_window = Window.partitionBy("area_id").orderBy("trained_on", "run_id")
    passed = F.col("failed_checks") == ""
    validated_df = runs_df.withColumn("failed_checks", failed_checks(rules)).withColumn(
        "version", F.when(passed, F.count_if(passed).over(area_window).cast("int"))
    )
    run_struct = F.struct("version", *validated_df.drop("version").columns)
    replayed_df = (
        validated_df.groupBy("area_id")
        .agg(F.sort_array(F.collect_list(run_struct)).alias("runs"))
        .withColumn(
            "promoted", F.aggregate("runs", F.slice("runs", 1, 0), append_if_promoted)
        )
        .select("promoted", F.explode("runs").alias("run"))
    )

    version = F.col("run.version")
    prior_promotions = F.filter("promoted", lambda run: run["version"] < version)
    return (
        replayed_df.withColumn("earlier", prior_promotions)
        .select(
            "run.*",
            _promotion_reason(F.col("run"), F.col("earlier"), rules).alias("won_by"),
            F.expr("try_element_at(promoted, -1).version AS production_version"),
        )
        .selectExpr(
            *validated_df.columns,
            "if(version IS NULL, NULL, coalesce(won_by, 'below_thresholds')) AS reason",
            """CASE WHEN version IS NULL THEN 'rejected'
                    WHEN won_by IS NULL THEN 'staging'
                    WHEN version = production_version THEN 'production'
                    ELSE 'archived'
               END AS status""",
            "production_version",
        )
    )


def _promotion_reason(
    run: Column, promoted_runs: Column, rules: PromotionRules
) -> Column:
    """Return the reason ``run`` replaces the last of ``promoted_runs``, or null if it does not."""
    production_run = F.try_element_at(promoted_runs, F.lit(-1))
    r2_gain = run["test_r2"] - production_run["test_r2"]
    has_lower_mae = run["test_mae"] < production_run["test_mae"]
    return (
        F.when(production_run.isNull(), "first")
        .when(run["mitigated_issues"] < run["baseline_issues"], "bias")
        .when((r2_gain > rules.r2_gain_with_lower_mae) & has_lower_mae, "performance")
        .when(r2_gain > rules.r2_gain_alone, "r2")
    )
