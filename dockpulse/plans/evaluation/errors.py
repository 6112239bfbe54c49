"""Error analysis for the served demand model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.numeric import percent
from dockpulse.functions.scores import (
    ErrorMetrics,
    demand_level,
    grade,
    plausibility_warning,
)
from dockpulse.functions.times import day_of
from dockpulse.operators.columns import alias_columns
from dockpulse.operators.lineage import checkpoint_with_metrics
from dockpulse.operators.ordering import top_k_per_group
from dockpulse.operators.quantiles import collect_quantiles
from dockpulse.operators.sampling import assign_expanding_window_folds
from dockpulse.plans.predictions import deduplicate_predictions, scored_predictions
from dockpulse.sources.tables import create_literal_df, read_table
from dockpulse.sources.workspace import Workspace

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
ERROR_PERCENTILES = {"median_error": 0.5, "p90_error": 0.9, "p95_error": 0.95}

# Prediction intervals are 95% normal intervals using 10% of all predictions' standard deviation.
BAND_Z = 1.96
BAND_SPREAD_SHARE = 0.1


def error_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean absolute error by hour of day, pivoted by day of week."""
    weekday = F.weekday("target_hour")
    abs_error = ErrorMetrics().absolute
    mae_exprs = {
        f"mae_{name}": F.avg(F.when(weekday == i, abs_error))
        for i, name in enumerate(WEEKDAYS)
    }
    return (
        _load_scored_predictions(spark, data_dir)
        .groupBy(F.hour("target_hour").alias("hour"))
        .agg(*alias_columns(mae_exprs))
    )


def daily_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean actual and predicted rides per date."""
    return (
        _load_scored_predictions(spark, data_dir)
        .groupBy(day_of("target_hour").alias("target_date"))
        .agg(
            F.count("*").alias("n"),
            F.avg("actual").alias("mean_actual"),
            F.avg("predicted").alias("mean_predicted"),
        )
    )


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Count residuals (actual minus predicted) in equal-width bins spanning their range."""
    log = read_table(spark, data_dir, "prediction_log")
    residual = F.col("actual") - F.col("predicted")
    # Duplicates do not affect the min or max, so skip deduplication here to avoid a shuffle.
    low, high = log.agg(F.min(residual), F.max(residual)).first()
    if low is None:
        return create_literal_df(
            spark, [], "bin INT, bin_low DOUBLE, bin_high DOUBLE, n BIGINT"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_width = (high - low) / bins

    bin_index = F.least(F.floor((residual - low) / bin_width), F.lit(bins - 1))
    counts = scored_predictions(log).groupBy(bin_index.alias("id")).count()
    bin_low = low + F.col("id") * bin_width
    return (
        spark.range(bins)
        .join(counts, "id", "left")
        .select(
            F.col("id").cast("int").alias("bin"),
            bin_low.alias("bin_low"),
            (bin_low + bin_width).alias("bin_high"),
            F.zeroifnull("count").alias("n"),
        )
    )


def best_worst_predictions(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the ``count`` best and ``count`` worst predictions by absolute error."""
    stacked = (
        _load_scored_predictions(spark, data_dir)
        .withColumn("abs_error", ErrorMetrics().absolute)
        .selectExpr(
            "*", "stack(2, 'best', abs_error, 'worst', -abs_error) AS (side, standing)"
        )
    )
    return top_k_per_group(
        stacked, ["side"], ["standing", "prediction_id"], count, "place"
    ).select(
        "side",
        "place",
        "prediction_id",
        "area_id",
        "target_hour",
        "actual",
        "predicted",
        "abs_error",
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction with its interval bounds, demand level and plausibility warning."""
    log = read_table(spark, data_dir, "prediction_log").filter("predicted IS NOT NULL")
    predictions, metrics = checkpoint_with_metrics(
        deduplicate_predictions(log).select("prediction_id", "predicted"),
        spread=F.stddev_pop("predicted"),
    )
    predicted = F.col("predicted")
    margin = BAND_Z * BAND_SPREAD_SHARE * (metrics["spread"] or 0.0)
    return predictions.withColumns(
        {
            "lower_bound": predicted - margin,
            "upper_bound": predicted + margin,
            "demand_level": demand_level(predicted),
            "warning": plausibility_warning(predicted),
        }
    )


def time_series_fold_scores(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Score logged predictions on consecutive time series folds without refitting the model."""
    order_by = ["target_hour", "prediction_id"]
    scored = _load_scored_predictions(spark, data_dir).select(
        *order_by, "actual", "predicted"
    )
    errors = ErrorMetrics()
    scores, means = checkpoint_with_metrics(
        assign_expanding_window_folds(scored, order_by, folds)
        .groupBy("fold", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            F.min("target_hour").alias("first_hour"),
            F.max("target_hour").alias("last_hour"),
            errors.mae().alias("mae"),
            errors.finite_r2().alias("r2"),
        ),
        mean_mae=F.avg("mae"),
        mean_r2=F.avg("r2"),
    )
    return scores.withColumns(
        {name: F.lit(mean).cast("double") for name, mean in means.items()}
    )


def mitigation_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare error metrics and percentiles before and after bias mitigation and save as JSON."""
    return compare_predictions(
        _load_scored_predictions(spark, data_dir), Workspace(spark, out_dir)
    )


def compare_predictions(
    scored: DataFrame, workspace: Workspace, **context: object
) -> DataFrame:
    """Compare ``baseline_predicted`` with ``predicted`` on the same rows and write a report."""
    models = {
        "baseline": ErrorMetrics(predicted="baseline_predicted"),
        "mitigated": ErrorMetrics(),
    }
    metric_exprs = {
        f"{model} {metric}": expr
        for model, errors in models.items()
        for metric, expr in {
            "mae": errors.mae(),
            "rmse": errors.rmse(),
            "r2": errors.r2(),
            "mape": errors.mape(),
            "max_error": F.max(errors.absolute),
        }.items()
    }
    paired, values = checkpoint_with_metrics(
        scored.select("actual", "predicted", "baseline_predicted").dropna(),
        **metric_exprs,
        rows=F.count("*"),
    )
    row_count = values.pop("rows")
    abs_errors = paired.select(
        *(errors.absolute.alias(model) for model, errors in models.items())
    )
    for model, quantiles in collect_quantiles(
        abs_errors, list(models), ERROR_PERCENTILES
    ).items():
        values |= {f"{model} {metric}": value for metric, value in quantiles.items()}

    metric_names = (
        dict.fromkeys(name.split()[1] for name in values) if row_count else ()
    )
    metrics_df = create_literal_df(
        workspace.spark,
        [
            (metric, *(values[f"{model} {metric}"] for model in models))
            for metric in metric_names
        ],
        "metric STRING, baseline_value DOUBLE, mitigated_value DOUBLE",
    )
    baseline = F.col("baseline_value")
    mitigated = F.col("mitigated_value")
    is_r2 = F.col("metric") == "r2"
    gain = F.when(is_r2, mitigated - baseline).otherwise(baseline - mitigated)
    comparison = metrics_df.withColumns(
        {
            "improvement": gain,
            "improvement_pct": F.when(baseline == 0, 0.0).otherwise(
                percent(gain, baseline)
            ),
            "grade": F.when(is_r2, grade(mitigated)),
        }
    )
    records = [row.asDict() for row in comparison.collect()]
    workspace.report("comparison", {"rows": row_count, "metrics": records, **context})
    return comparison


def _load_scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_predictions(read_table(spark, data_dir, "prediction_log"))
