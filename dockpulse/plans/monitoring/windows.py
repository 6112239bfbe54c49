"""Selection of the current and baseline windows for drift monitoring."""

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.times import day_of, month_start
from dockpulse.plans.monitoring.baselines import OVERALL_BASELINE_MONTH
from dockpulse.settings import Monitoring


class DriftWindows(NamedTuple):
    """Filter conditions for both windows, with the resolved and requested baseline months."""

    baseline: Column
    current: Column
    baseline_month: int
    wanted_month: int


def select_drift_windows(
    df: DataFrame, time_col: str, settings: Monitoring
) -> DriftWindows:
    """Select the current window and the matching calendar month of training data as its baseline.

    The current window is the latest production month, or the test period if there is none. If the
    baseline month has too few rows, the full training period is used instead.
    """
    in_training = day_of(time_col) < settings.splits.test_start
    in_production = day_of(time_col) >= settings.splits.production_start
    split = (
        F.when(in_training, "training")
        .when(in_production, "production")
        .otherwise("test")
    )
    row_counts = {"training": Counter(), "test": Counter(), "production": Counter()}
    for split_name, month, count in (
        df.groupBy(split, month_start(time_col)).count().collect()
    ):
        row_counts[split_name][
            month if split_name == "production" else month.month
        ] += count

    if row_counts["production"]:
        latest_month = max(row_counts["production"])
        is_current = in_production & (day_of(time_col) >= latest_month)
        month = latest_month.month
    else:
        is_current = ~in_training & ~in_production
        month = max(
            sorted(row_counts["test"]),
            key=row_counts["test"].get,
            default=OVERALL_BASELINE_MONTH,
        )
    if settings.baseline_month is not None:
        month = settings.baseline_month
    if row_counts["training"][month] >= settings.min_baseline_rows:
        return DriftWindows(
            in_training & (F.month(time_col) == month), is_current, month, month
        )
    return DriftWindows(in_training, is_current, OVERALL_BASELINE_MONTH, month)
