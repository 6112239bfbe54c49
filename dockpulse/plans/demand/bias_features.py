"""Extra features and sample weights that target the hours with the largest prediction errors."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.calendar import membership_flag
from dockpulse.functions.numeric import flag
from dockpulse.operators.lineage import checkpoint
from dockpulse.plans.demand.features import demand_feature_matrix
from dockpulse.settings import DateSplits
from dockpulse.sources.workspace import Workspace

log = logging.getLogger(__name__)

BIAS_FEATURES = (
    "is_hour_8",
    "is_hour_17_18",
    "rush_intensity",
    "high_demand_flag",
    "low_demand_flag",
    "demand_volatility",
    "problem_period",
    "hour_group",
)

# Peak hours, the hours adjacent to them, and the inclusive end of each hour group except the last.
PEAK_HOURS = (8, 17, 18)
SHOULDER_HOURS = (7, 9, 16, 19)
HOUR_GROUP_ENDS = (6, 10, 14, 18)

MAX_SAFE_WEIGHT = 2


@dataclass(frozen=True)
class TrainingQuantiles:
    """Thresholds computed on the training set, to be reused at inference time."""

    last_hour_q25: float | None
    last_hour_q75: float | None
    rides_q90: float | None


def bias_features_and_weights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    splits: DateSplits = DateSplits(),
) -> DataFrame:
    """Split the hourly table by date and add the bias-aware features and training weights."""
    split_df = split_by_date(demand_feature_matrix(spark, data_dir), splits)
    return prepare_bias_mitigation(split_df, Workspace(spark, out_dir)).select(
        "ride_date", "hour", "split_name", *BIAS_FEATURES, "weight"
    )


def split_by_date(df: DataFrame, splits: DateSplits = DateSplits()) -> DataFrame:
    """Add ``split_name`` (train, validation or test) and drop rows outside those date ranges."""
    ride_date = F.col("ride_date")
    split_name = (
        F.when(ride_date < splits.validation_start, "train")
        .when(ride_date < splits.test_start, "validation")
        .otherwise("test")
    )
    filtered_df = df.filter(
        (ride_date >= splits.train_start) & (ride_date < splits.production_start)
    )
    return checkpoint(filtered_df.withColumn("split_name", split_name))


def prepare_bias_mitigation(split_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Add bias features and ``weight``, and save the training quantiles and weight statistics."""
    is_train = F.col("split_name") == "train"
    train = split_df.filter(is_train)
    quantiles = training_quantiles(train)
    workspace.report("training_quantiles", asdict(quantiles))

    raw_weight = _sample_weight(quantiles)
    min_weight, max_weight, mean, stddev = train.agg(
        F.min(raw_weight),
        F.max(raw_weight),
        F.avg(raw_weight),
        F.stddev_pop(raw_weight),
    ).first()
    if mean:
        summary = {
            "least": min_weight,
            "greatest": max_weight,
            "mean": mean,
            "deviation": stddev,
        }
        summary = {name: value / mean for name, value in summary.items()}
        summary["too_heavy"] = summary["greatest"] > MAX_SAFE_WEIGHT
        if summary["too_heavy"]:
            log.warning(
                "a training weight of %.2f invites overfitting", summary["greatest"]
            )
        workspace.report("training_weights", summary)
    weight = F.when(is_train, raw_weight / (mean or 1.0))
    return split_df.withColumns({**build_bias_features(quantiles), "weight": weight})


def training_quantiles(train: DataFrame) -> TrainingQuantiles:
    """Compute exact quantiles. The built-in aggregate is safe with one row per training hour."""
    quantile_specs = [
        ("rides_last_hour", 0.25),
        ("rides_last_hour", 0.75),
        ("ride_count", 0.9),
    ]
    return TrainingQuantiles(
        *train.agg(*(F.percentile(*spec) for spec in quantile_specs)).first()
    )


def build_bias_features(quantiles: TrainingQuantiles) -> dict[str, Column]:
    """Build the bias feature expressions from the columns of the feature matrix."""
    hour = F.col("hour")
    rides_last_hour = F.col("rides_last_hour")
    is_peak = membership_flag(hour, PEAK_HOURS)
    return {
        "is_hour_8": membership_flag(hour, (8,)),
        "is_hour_17_18": membership_flag(hour, (17, 18)),
        "rush_intensity": is_peak + 0.5 * membership_flag(hour, SHOULDER_HOURS),
        "high_demand_flag": flag(rides_last_hour > quantiles.last_hour_q75),
        "low_demand_flag": flag(rides_last_hour < quantiles.last_hour_q25),
        "demand_volatility": F.abs(rides_last_hour - F.col("rides_rolling_3h")),
        "problem_period": F.greatest(
            is_peak, "weekday_morning_rush", "weekday_evening_rush"
        ),
        "hour_group": sum(flag(hour > end) for end in HOUR_GROUP_ENDS),
    }


def _sample_weight(quantiles: TrainingQuantiles) -> Column:
    hour = F.col("hour")
    factors = [
        (hour == 17, 1.3),
        (hour == 16, 1.2),
        (F.col("ride_count") > quantiles.rides_q90, 1.2),
        (hour.between(16, 18) & (F.col("is_weekend") == 0), 1.15),
    ]
    weight = F.lit(1.0)
    for condition, factor in factors:
        weight *= F.when(condition, factor).otherwise(1.0)
    return weight
