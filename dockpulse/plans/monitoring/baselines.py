"""Versioned baselines of the training data, overall and per calendar month, for drift monitoring.

Demand is seasonal, so a month is best compared with the same month of earlier years. Month 0
represents all training rows and is the fallback for months with too few rows.

Each version is self-contained: it includes the reference rows, numeric statistics and category
proportions, so monitoring can always load the latest one.
"""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.functions.times import day_of, moment
from dockpulse.operators.quantiles import describe
from dockpulse.plans.predictions import deduplicate_predictions
from dockpulse.settings import Monitoring
from dockpulse.sources.tables import (
    LOGGED_FLAG_FEATURES,
    LOGGED_NUMERIC_FEATURES,
    create_literal_df,
    read_table,
)
from dockpulse.sources.workspace import Workspace

OVERALL_BASELINE_MONTH = 0
QUANTILES = {"q10": 0.1, "q25": 0.25, "median": 0.5, "q75": 0.75, "q90": 0.9}

_NUMERIC_COLUMNS = (*LOGGED_NUMERIC_FEATURES, "actual", "predicted")
_COVERAGE_SCHEMA = "baseline_month INT, baseline_rows BIGINT, first_date DATE, last_date DATE, years STRING"


class Baseline(NamedTuple):
    """The numeric statistics and category proportions of a saved baseline version."""

    version: int
    numeric: DataFrame
    categories: DataFrame


def monitoring_numeric_baselines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Monitoring = Monitoring(),
) -> DataFrame:
    """Save a baseline of the training period and return its numeric column statistics."""
    return _save_baseline_from_log(
        data_dir, Workspace(spark, out_dir), settings
    ).numeric


def monitoring_category_baselines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Monitoring = Monitoring(),
) -> DataFrame:
    """Save a baseline of the training period and return its flag feature proportions."""
    return _save_baseline_from_log(
        data_dir, Workspace(spark, out_dir), settings
    ).categories


def save_baseline(
    df: DataFrame,
    time_col: str,
    workspace: Workspace,
    numeric_cols: Sequence[str],
    flag_cols: Sequence[str],
    settings: Monitoring = Monitoring(),
    **extra_metadata: Any,
) -> Baseline:
    """Write the rows, partitioned by calendar month, and their statistics as the next version.

    The metadata report is written last and commits the version.
    """
    version = len((workspace.folder / "reports" / "baseline").names()) + 1
    table = workspace.table(f"baselines/v{version}/rows", split_by="calendar_month")
    table.write(
        df.select(
            time_col,
            *numeric_cols,
            *flag_cols,
            F.month(time_col).alias("calendar_month"),
        )
    )
    baseline_df = table.read().withColumn(
        "baseline_month",
        F.explode(F.array(F.lit(OVERALL_BASELINE_MONTH), F.month(time_col))),
    )

    coverage_rows = sorted(_compute_coverage(baseline_df, time_col).collect())
    eligible_rows = [
        row
        for row in coverage_rows
        if row.baseline_month == OVERALL_BASELINE_MONTH
        or row.baseline_rows >= settings.min_baseline_rows
    ]
    baseline_df = baseline_df.filter(
        F.col("baseline_month").isin([row.baseline_month for row in eligible_rows])
    )
    coverage_df = create_literal_df(workspace.spark, eligible_rows, _COVERAGE_SCHEMA)
    summary_df = _compute_statistics(baseline_df, numeric_cols).join(
        coverage_df, "baseline_month"
    )
    statistics = workspace.publish(f"baselines/v{version}/numeric", summary_df)
    proportions = workspace.publish(
        f"baselines/v{version}/categories",
        _compute_flag_proportions(baseline_df, flag_cols),
    )

    metadata = {
        "version": version,
        "numeric_features": list(numeric_cols),
        "categorical_features": list(flag_cols),
        "baselines": [row.asDict() for row in eligible_rows],
        "skipped_as_too_small": [
            row.asDict() for row in coverage_rows if row not in eligible_rows
        ],
    }
    workspace.report("baseline", metadata | extra_metadata)
    return Baseline(version, statistics, proportions)


def load_baseline_rows(workspace: Workspace, month: int) -> tuple[DataFrame, int]:
    """Return the latest baseline's rows for a calendar month, and the baseline month used."""
    metadata = workspace.latest_report("baseline")
    table = workspace.table(
        f"baselines/v{metadata['version']}/rows", split_by="calendar_month"
    )
    if month != OVERALL_BASELINE_MONTH and any(
        entry["baseline_month"] == month for entry in metadata["baselines"]
    ):
        return table.read([month]), month
    return table.read(), OVERALL_BASELINE_MONTH


def _save_baseline_from_log(
    data_dir: str, workspace: Workspace, settings: Monitoring
) -> Baseline:
    log_df = read_table(workspace.spark, data_dir, "prediction_log")
    in_training = F.col("target_hour") < moment(settings.splits.test_start)
    training_df = deduplicate_predictions(log_df.filter(in_training))
    return save_baseline(
        training_df,
        "target_hour",
        workspace,
        _NUMERIC_COLUMNS,
        LOGGED_FLAG_FEATURES,
        settings,
    )


def _compute_coverage(baseline_df: DataFrame, time_col: str) -> DataFrame:
    return baseline_df.groupBy("baseline_month").agg(
        F.count("*").alias("baseline_rows"),
        day_of(F.min(time_col)).alias("first_date"),
        day_of(F.max(time_col)).alias("last_date"),
        F.array_join(F.sort_array(F.collect_set(F.year(time_col))), ",").alias("years"),
    )


def _compute_statistics(baseline_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute summary statistics per baseline month and feature.

    Predictions use the population standard deviation: they are the full model output, not a sample.
    """
    summary_df = describe(
        baseline_df, features, QUANTILES, by=["baseline_month"]
    ).filter("n > 0")
    return summary_df.selectExpr(
        "baseline_month",
        "column_name AS feature",
        "n",
        "mean",
        "if(column_name = 'predicted', population_std, std) AS std",
        "minimum",
        "maximum",
        *QUANTILES,
    )


def _compute_flag_proportions(
    baseline_df: DataFrame, flag_cols: Sequence[str]
) -> DataFrame:
    feature_window = Window.partitionBy("baseline_month", "feature")
    return (
        baseline_df.unpivot("baseline_month", list(flag_cols), "feature", "flag_value")
        .filter("flag_value IS NOT NULL")
        .groupBy("baseline_month", "feature", "flag_value")
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "n_samples": F.sum("n").over(feature_window),
                "n_unique": F.count("*").over(feature_window),
            }
        )
        .withColumn("proportion", F.expr("n / n_samples"))
    )
