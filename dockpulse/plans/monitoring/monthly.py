"""Drift in each post-training month of the prediction log, relative to the full training period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.functions.numeric import percent, population_std
from dockpulse.functions.scores import ErrorMetrics
from dockpulse.functions.times import moment, month_start
from dockpulse.operators.columns import union_all
from dockpulse.operators.drift import (
    category_tests,
    kolmogorov_smirnov,
    paired_counts,
    population_stability,
)
from dockpulse.operators.lineage import checkpoint
from dockpulse.plans.predictions import deduplicate_predictions
from dockpulse.settings import AlertThresholds, Monitoring
from dockpulse.sources.tables import (
    LOGGED_FLAG_FEATURES,
    LOGGED_NUMERIC_FEATURES,
    read_table,
)


def feature_drift_psi(
    spark: SparkSession, data_dir: str, settings: Monitoring = Monitoring()
) -> DataFrame:
    """Classify monthly numeric feature drift by population stability index (PSI) and mean shift."""
    log_df = read_table(spark, data_dir, "prediction_log")
    training_df = log_df.filter(~_is_after_training(settings))
    scores = population_stability(
        _add_monthly_period(log_df, settings), LOGGED_NUMERIC_FEATURES, training_df
    )
    has_enough_rows = (F.col("n_current") >= settings.min_current_rows) & (
        F.col("n_baseline") > 0
    )
    psi = F.col("psi")
    mean_shift = F.col("mean_shift_pct")
    severity = F.coalesce(
        F.when(~has_enough_rows, "insufficient"),
        _classify_severity(psi, settings.psi),
        _classify_severity(mean_shift, settings.mean_shift_pct),
        F.lit("none"),
    )
    return scores.withColumnRenamed("period", "month_start").withColumns(
        {
            "psi": F.when(has_enough_rows, psi),
            "mean_shift_pct": F.when(has_enough_rows, mean_shift),
            "severity": severity,
        }
    )


def feature_drift_ks(
    spark: SparkSession, data_dir: str, settings: Monitoring = Monitoring()
) -> DataFrame:
    """Test each numeric feature's monthly distribution with the Kolmogorov-Smirnov statistic."""
    test_results = kolmogorov_smirnov(
        _compute_monthly_counts(spark, data_dir, LOGGED_NUMERIC_FEATURES, settings)
    )
    return test_results.withColumnRenamed("period", "month_start").withColumn(
        "drifted", drifted(settings)
    )


def category_drift(
    spark: SparkSession, data_dir: str, settings: Monitoring = Monitoring()
) -> DataFrame:
    """Test each flag's monthly proportions by chi-square and Jensen-Shannon distance."""
    test_results = category_tests(
        _compute_monthly_counts(spark, data_dir, LOGGED_FLAG_FEATURES, settings)
    )
    distance = F.col("js_distance")
    insufficient_data = distance.isNull() | (
        F.col("n_current") < settings.min_current_rows
    )
    severity = F.coalesce(
        F.when(insufficient_data, "insufficient"),
        _classify_severity(distance, settings.js_distance),
        F.lit("none"),
    )
    return test_results.withColumnRenamed("period", "month_start").withColumn(
        "severity", severity
    )


def monthly_drift_verdict(
    spark: SparkSession, data_dir: str, settings: Monitoring = Monitoring()
) -> DataFrame:
    """Return one row per month with drifted feature counts, overall severity and a retrain flag.

    Numeric features are scored by PSI, flags by Jensen-Shannon distance. Unlike p-values, neither
    metric becomes more likely to trigger an alert just because the sample size grows.
    """
    feature_severities = union_all(
        drift_fn(spark, data_dir, settings).select("month_start", "feature", "severity")
        for drift_fn in (feature_drift_psi, category_drift)
    )
    drifted_features_expr = (
        "collect_list(if(severity IN ('critical', 'warning'), feature, NULL))"
    )
    monthly_summary = feature_severities.groupBy("month_start").agg(
        F.expr("count_if(severity != 'insufficient') AS features_checked"),
        F.expr("count_if(severity = 'critical') AS critical_features"),
        F.expr("count_if(severity = 'warning') AS warning_features"),
        F.expr(
            f"array_join(sort_array({drifted_features_expr}), ',') AS drifted_features"
        ),
    )
    warning_limit_reached = (
        F.col("warning_features") >= settings.warnings_to_retrain
    ).eqNullSafe(True)
    return monthly_summary.selectExpr(
        "*",
        """CASE WHEN critical_features > 0 THEN 'critical'
                WHEN warning_features > 0 THEN 'warning'
                WHEN features_checked > 0 THEN 'none'
                ELSE 'insufficient'
           END AS severity""",
    ).withColumn("retrain", (F.col("critical_features") > 0) | warning_limit_reached)


def prediction_performance_drift(
    spark: SparkSession, data_dir: str, settings: Monitoring = Monitoring()
) -> DataFrame:
    """Check each month for prediction drift and accuracy degradation."""
    predictions = _add_monthly_period(
        read_table(spark, data_dir, "prediction_log"), settings
    )
    return compute_model_drift(predictions, settings).withColumnRenamed(
        "period", "month_start"
    )


def area_prediction_shift(
    spark: SparkSession, data_dir: str, settings: Monitoring = Monitoring()
) -> DataFrame:
    """Classify the shift in prediction mean and standard deviation per area and month."""
    log_df = read_table(spark, data_dir, "prediction_log").filter(
        "predicted IS NOT NULL"
    )
    metrics = F.struct(
        F.count("*").alias("n"),
        F.avg("predicted").alias("mean"),
        population_std("predicted").alias("std"),
    )
    baseline_metrics = F.first(
        F.when(F.col("period").isNull(), F.col("now")), ignorenulls=True
    )
    monthly_metrics = (
        _add_monthly_period(log_df, settings)
        .groupBy("area_id", "period")
        .agg(metrics.alias("now"))
        .withColumn("before", baseline_metrics.over(Window.partitionBy("area_id")))
        .filter("period IS NOT NULL")
    )
    mean_shift, std_shift = (
        F.when(F.col("before").isNotNull(), F.zeroifnull(_change_pct(metric)))
        for metric in ("mean", "std")
    )
    severity = F.coalesce(
        F.when(F.col("before").isNull(), "no_baseline"),
        _classify_severity(mean_shift, settings.mean_shift_pct),
        _classify_severity(std_shift, settings.std_shift_pct),
        F.lit("none"),
    )
    return monthly_metrics.select(
        "area_id",
        F.col("period").alias("month_start"),
        F.zeroifnull("before.n").alias("n_baseline"),
        F.col("now.n").alias("n_current"),
        mean_shift.alias("mean_shift_pct"),
        std_shift.alias("std_shift_pct"),
        severity.alias("severity"),
    )


def compute_model_drift(predictions: DataFrame, settings: Monitoring) -> DataFrame:
    """Compute prediction and accuracy drift per ``period``. Null-period rows are the baseline."""
    errors = ErrorMetrics()
    metrics = F.struct(
        F.avg("predicted").alias("mean"),
        population_std("predicted").alias("std"),
        errors.mae().alias("mae"),
        errors.r2().alias("r2"),
    )
    period_metrics = checkpoint(predictions.groupBy("period").agg(metrics.alias("now")))
    baseline_metrics = period_metrics.filter("period IS NULL").select("now").scalar()

    mean_shift, std_change = (
        F.coalesce(
            _change_pct(metric), F.expr(f"100 * abs(now.{metric} - before.{metric})")
        )
        for metric in ("mean", "std")
    )
    has_shifted = (mean_shift >= settings.mean_shift_pct.warning) | (
        std_change >= settings.std_shift_pct.warning
    )
    severity = (
        F.when(mean_shift >= settings.mean_shift_pct.critical, "major")
        .when(has_shifted, "minor")
        .otherwise("none")
    )
    is_degraded = (F.expr("before.r2 - now.r2") >= settings.r2_drop) | (
        percent(F.expr("now.mae - before.mae"), "before.mae") >= settings.mae_rise_pct
    )
    return (
        period_metrics.filter("period IS NOT NULL")
        .withColumn("before", baseline_metrics)
        .select(
            "period",
            mean_shift.alias("mean_shift_pct"),
            std_change.alias("std_change_pct"),
            severity.alias("prediction_severity"),
            F.col("before.mae").alias("baseline_mae"),
            F.col("now.mae").alias("current_mae"),
            F.col("before.r2").alias("baseline_r2"),
            F.col("now.r2").alias("current_r2"),
            is_degraded.eqNullSafe(True).alias("degraded"),
        )
    )


def drifted(settings: Monitoring) -> Column:
    """Return whether ``p_value`` is significant; false if the test could not be run."""
    return (F.col("p_value") < settings.significance).eqNullSafe(True)


def _is_after_training(settings: Monitoring) -> Column:
    return F.col("target_hour") >= moment(settings.splits.test_start)


def _add_monthly_period(log_df: DataFrame, settings: Monitoring) -> DataFrame:
    period = F.when(_is_after_training(settings), month_start("target_hour"))
    return deduplicate_predictions(log_df).withColumn("period", period)


def _compute_monthly_counts(
    spark: SparkSession, data_dir: str, features: Sequence[str], settings: Monitoring
) -> DataFrame:
    log_df = read_table(spark, data_dir, "prediction_log")
    post_training_df = log_df.filter(_is_after_training(settings))
    months = post_training_df.agg(F.collect_set(month_start("target_hour"))).first()[0]
    return paired_counts(_add_monthly_period(log_df, settings), features, months)


def _classify_severity(score: Column, thresholds: AlertThresholds) -> Column:
    return F.when(score > thresholds.critical, "critical").when(
        score > thresholds.warning, "warning"
    )


def _change_pct(metric: str) -> Column:
    """Return the absolute percent change from ``before`` to ``now``; null if the baseline is 0."""
    return percent(
        F.expr(f"abs(now.{metric} - before.{metric})"), F.abs(f"before.{metric}")
    )
