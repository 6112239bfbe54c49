"""Batch inference for riders' demand requests using the trained network model.

A request provides only time and weather features. The other inputs are imputed with typical values
for that hour, and derived features use the same logic as in training.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.times import day_of
from dockpulse.operators.columns import alias_columns
from dockpulse.operators.joins import skew_safe_join
from dockpulse.operators.trees import GBTConfig, RandomForestConfig, TreeModel
from dockpulse.plans.demand.bias_features import TrainingQuantiles, build_bias_features
from dockpulse.plans.demand.features import demand_feature_matrix, add_derived_features
from dockpulse.plans.demand.lookups import compute_ride_shares, usual_rides
from dockpulse.plans.demand.serving import (
    UNKNOWN_STATION_SHARE,
    validate_requests,
    allocate_demand,
    enrich_requests,
)
from dockpulse.plans.models.network import CANDIDATE_MODELS
from dockpulse.plans.models.weekly import WeeklyTrainingJob
from dockpulse.settings import DateSplits
from dockpulse.sources.tables import read_table
from dockpulse.sources.workspace import Workspace

# Defaults for features missing from a request: the offset of the daily min and max from its
# temperature (4 degrees Fahrenheit), lag and rolling features as multiples of the hour's typical
# ride count, and typical ride statistics.
HALF_TEMPERATURE_RANGE = 20 / 9
HISTORY_FACTORS = {
    "rides_same_hour_yesterday": Decimal("0.95"),
    "rides_same_hour_last_week": Decimal("0.98"),
    "rides_rolling_3h": Decimal("1.05"),
    "rides_rolling_24h": Decimal(8),
}
DEFAULT_RIDE_STATS = {
    "duration_mean": 15.5,
    "duration_std": 8.2,
    "duration_median": 12.0,
    "distance_mean": 3.8,
    "distance_std": 1.9,
    "distance_median": 2.5,
    "member_ratio": 0.65,
}

# Features included in the output with each prediction.
REPORTED_FEATURES = (
    "temp_avg",
    "prcp",
    "rides_last_hour",
    "rides_rolling_3h",
    "is_cold",
    "high_demand_flag",
    "hour_group",
)


def request_model_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    splits: DateSplits = DateSplits(),
    contenders: Sequence[GBTConfig | RandomForestConfig] = CANDIDATE_MODELS,
) -> DataFrame:
    """Predict station-level demand for logged requests with the bias-mitigated model.

    Uses the latest model the weekly training job saved in ``model_dir``, promoted or not. If
    ``model_dir`` is not set, a model is trained and saved first. Requests without a station are
    rejected, written to the output directory and counted in a report with the model version.
    """
    workspace = Workspace(spark, out_dir)
    model_store = Workspace(spark, model_dir) if model_dir else workspace
    if not model_dir:
        job = WeeklyTrainingJob(model_store, contenders)
        job.prepare(demand_feature_matrix(spark, data_dir), splits)
        job.train_and_retrain()
    model_card = model_store.latest_report("mitigated_model")

    trips_df = read_table(spark, data_dir, "trips")
    requests_df, rejected_count = validate_requests(
        read_table(spark, data_dir, "rider_requests"), workspace
    )
    workspace.report(
        "serving",
        {"model_version": model_card["version"], "refused_requests": rejected_count},
    )
    quantiles = TrainingQuantiles(**model_card["training_quantiles"])
    features_df = build_request_features(
        enrich_requests(requests_df, usual_rides(trips_df)), quantiles
    )
    scored_df = TreeModel.load_version(model_store, model_card["version"]).predict(
        features_df, "score"
    )
    shares_df = allocate_demand(
        read_table(spark, data_dir, "stations"), compute_ride_shares(trips_df), 0.0
    )
    return scale_to_stations(
        scored_df.select(
            "request_id", "station_id", "local_hour", *REPORTED_FEATURES, "score"
        ),
        shares_df,
    )


def build_request_features(
    requests_df: DataFrame, quantiles: TrainingQuantiles
) -> DataFrame:
    """Build the mitigated model's features from the output of ``enrich_requests``."""
    temperature = F.col("temperature")
    base_rides = F.col("base_rides")
    base_features = {
        "ride_date": day_of("local_hour"),
        "hour": F.hour("local_hour"),
        "temp_avg": temperature,
        "tmax": temperature + HALF_TEMPERATURE_RANGE,
        "tmin": temperature - HALF_TEMPERATURE_RANGE,
        "prcp": F.col("precipitation"),
        "rides_last_hour": base_rides,
        **{
            name: F.round(base_rides * factor).cast("double")
            for name, factor in HISTORY_FACTORS.items()
        },
        **{name: F.lit(value) for name, value in DEFAULT_RIDE_STATS.items()},
    }
    base_df = requests_df.select(
        "request_id", "station_id", "local_hour", *alias_columns(base_features)
    )
    return add_derived_features(base_df).withColumns(build_bias_features(quantiles))


def scale_to_stations(scored_df: DataFrame, shares_df: DataFrame) -> DataFrame:
    """Scale the network ``score`` by each station's ``share``, treating negative scores as zero."""
    score = F.col("score")
    share = F.coalesce("share", F.lit(UNKNOWN_STATION_SHARE))
    return skew_safe_join(
        scored_df, shares_df.select("station_id", "share"), ["station_id"]
    ).withColumns(
        {
            "share": share,
            "predicted_demand": F.round(F.greatest(score, F.lit(0.0)) * share).cast(
                "long"
            ),
            "confidence": F.when(score < 0, "medium").otherwise("high"),
        }
    )
