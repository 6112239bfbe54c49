"""Daily drift checks, and synthetic drift injection to verify that they trigger alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.calendar import encode_cyclic
from dockpulse.functions.numeric import snap_to_zero
from dockpulse.functions.times import moment
from dockpulse.operators.lineage import checkpoint
from dockpulse.operators.sampling import SEED, uniform
from dockpulse.plans.demand.features import (
    FEATURES,
    FLAG_FEATURES,
    NUMERIC_FEATURES,
    demand_feature_matrix,
)
from dockpulse.plans.monitoring.assessment import (
    ACTIONS_BY_STATUS,
    CURRENT_PERIOD,
    assess_drift,
    run_flag_drift_tests,
    run_numeric_drift_tests,
)
from dockpulse.plans.monitoring.baselines import load_baseline_rows
from dockpulse.plans.monitoring.windows import select_drift_windows
from dockpulse.plans.predictions import deduplicate_predictions
from dockpulse.settings import Monitoring
from dockpulse.sources.tables import (
    LOGGED_FLAG_FEATURES,
    LOGGED_NUMERIC_FEATURES,
    create_literal_df,
    read_table,
)
from dockpulse.sources.workspace import Workspace

# Synthetic drift scenario: higher temperatures, higher demand, later hours and more weekend rows.
INJECTED_TEMPERATURE_SHIFT = 10
INJECTED_DEMAND_FACTOR = 1.8
INJECTED_HOUR_SHIFT = 3
INJECTED_WEEKEND_PROBABILITY = 0.4


def drift_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Monitoring = Monitoring(),
    baseline_dir: str | None = None,
) -> DataFrame:
    """Test the latest predictions for drift, write a dated report and decide whether to retrain.

    Uses the latest baseline in ``baseline_dir`` if given, otherwise the log's training period.
    Returns one row, or none if there are no current or no baseline rows.
    """
    log_df = read_table(spark, data_dir, "prediction_log")
    windows = select_drift_windows(
        deduplicate_predictions(log_df), "target_hour", settings
    )
    current_df = deduplicate_predictions(log_df.filter(windows.current))
    if baseline_dir:
        baseline_df, baseline_month = load_baseline_rows(
            Workspace(spark, baseline_dir), windows.wanted_month
        )
    else:
        baseline_df = deduplicate_predictions(log_df.filter(windows.baseline))
        baseline_month = windows.baseline_month
    assessment = assess_drift(
        baseline_df, current_df, LOGGED_NUMERIC_FEATURES, LOGGED_FLAG_FEATURES, settings
    )
    assessment.publish(Workspace(spark, out_dir), baseline_month=baseline_month)

    summary_row = (
        baseline_month,
        assessment.baseline_rows,
        assessment.current_rows,
        len(assessment.drifted_features),
        assessment.drift_share,
        ",".join(assessment.drifted_features),
        assessment.prediction_severity,
        assessment.degraded,
        assessment.status,
        ACTIONS_BY_STATUS[assessment.status],
    )
    return create_literal_df(
        spark,
        [summary_row] if assessment.baseline_rows and assessment.current_rows else [],
        """baseline_month INT, baseline_rows BIGINT, current_rows BIGINT, n_drifted INT,
        drift_share DOUBLE, drifted_features STRING, prediction_severity STRING, degraded BOOLEAN,
        status STRING, action STRING""",
    )


def demand_feature_drift(
    spark: SparkSession, data_dir: str, settings: Monitoring = Monitoring()
) -> DataFrame:
    """Rebuild the hourly features from raw data and test each against the baseline month."""
    feature_matrix = checkpoint(demand_feature_matrix(spark, data_dir))
    windows = select_drift_windows(feature_matrix, "ride_date", settings)
    features_df = feature_matrix.filter(windows.baseline | windows.current).select(
        F.when(windows.current, CURRENT_PERIOD).alias("period"),
        *rounded_feature_columns()
    )
    test_results = run_numeric_drift_tests(
        features_df, NUMERIC_FEATURES, settings
    ).unionByName(run_flag_drift_tests(features_df, FLAG_FEATURES, settings))
    expected_tests = create_literal_df(
        spark,
        [
            (
                name,
                windows.baseline_month,
                "chisquare" if name in FLAG_FEATURES else "ks",
            )
            for name in FEATURES
        ],
        "feature STRING, baseline_month INT, test_name STRING",
    )
    return (
        expected_tests.join(test_results.drop("test_name"), "feature", "left")
        .fillna({"n_baseline": 0, "n_current": 0, "drifted": False})
        .withColumn("statistic", snap_to_zero("statistic"))
    )


def drift_injection_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Monitoring = Monitoring(),
    seed: int = SEED,
) -> DataFrame:
    """Inject drift into the test period, assess it and write a report flagged as injected."""
    log_df = read_table(spark, data_dir, "prediction_log")
    log_df = log_df.filter(
        F.col("target_hour") < moment(settings.splits.production_start)
    )
    windows = select_drift_windows(
        deduplicate_predictions(log_df), "target_hour", settings
    )
    drifted_df = inject_drift(
        deduplicate_predictions(log_df.filter(windows.current)), seed
    )

    baseline_df = deduplicate_predictions(log_df.filter(windows.baseline))
    baseline_df = baseline_df.withColumn("hour", F.hour("target_hour"))
    assessment = assess_drift(
        baseline_df,
        drifted_df,
        (*LOGGED_NUMERIC_FEATURES, "hour"),
        LOGGED_FLAG_FEATURES,
        settings,
    )
    assessment.publish(
        Workspace(spark, out_dir), injected=True, baseline_month=windows.baseline_month
    )
    return drifted_df.select(
        "prediction_id",
        "temp_avg",
        "rides_last_hour",
        "rides_rolling_3h",
        "hour",
        "hour_sin",
        "hour_cos",
        "is_weekend",
    )


def rounded_feature_columns() -> list[Column]:
    """Return the feature columns, rounding numeric ones so floating-point error cannot break ties."""
    rounded_cols = [F.round(name, 9).alias(name) for name in NUMERIC_FEATURES]
    return [*rounded_cols, *map(F.col, FLAG_FEATURES)]


def inject_drift(predictions: DataFrame, seed: int = SEED) -> DataFrame:
    """Apply synthetic drift to the features of logged predictions."""
    shifted_hour = (F.hour("target_hour") + INJECTED_HOUR_SHIFT) % 24
    is_sampled = uniform(["prediction_id"], seed) < INJECTED_WEEKEND_PROBABILITY
    flip_to_weekend = (F.col("is_weekend") == 0) & is_sampled
    return predictions.withColumns(
        {
            "temp_avg": F.col("temp_avg") + INJECTED_TEMPERATURE_SHIFT,
            "rides_last_hour": F.col("rides_last_hour") * INJECTED_DEMAND_FACTOR,
            "rides_rolling_3h": F.col("rides_rolling_3h") * INJECTED_DEMAND_FACTOR,
            "is_weekend": F.when(flip_to_weekend, 1).otherwise(F.col("is_weekend")),
            "hour": shifted_hour,
            **encode_cyclic("hour", shifted_hour, 24),
        }
    )
