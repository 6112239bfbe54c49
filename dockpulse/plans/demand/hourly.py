"""Network-wide hourly ride demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.geo import EARTH_RADIUS_KM, haversine
from dockpulse.functions.numeric import snap_to_zero
from dockpulse.functions.times import at_hour, day_of
from dockpulse.operators.lineage import checkpoint_with_metrics
from dockpulse.operators.ordering import get_max_group_size
from dockpulse.operators.quantiles import aggregate_with_medians
from dockpulse.plans.rides import is_member, filter_valid_duration_rides
from dockpulse.sources.tables import read_table

_MEASURES = {"duration": "minutes", "distance": "kilometres"}

RIDE_STAT_COLUMNS = (
    *(
        f"{measure}_{stat}"
        for measure in _MEASURES
        for stat in ("mean", "std", "median")
    ),
    "member_ratio",
)


def hourly_system_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride statistics for every hour from the first to the last day with rides."""
    return aggregate_hourly_demand(read_table(spark, data_dir, "trips"))


def approx_hourly_medians(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Approximate the median ride duration in minutes for each hour in a single pass.

    The relative rank error is at most 1/``accuracy``.
    """
    return (
        filter_valid_duration_rides(read_table(spark, data_dir, "trips"))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("ride_count"),
            F.avg("minutes").alias("duration_mean"),
            F.percentile_approx("minutes", 0.5, accuracy).alias("median_estimate"),
        )
    )


def aggregate_hourly_demand(trips: DataFrame) -> DataFrame:
    """Aggregate ride count, duration, distance and member ratio by hour, zero-filling gaps."""
    epoch_day = F.unix_date(day_of("hour_start"))
    hourly_stats, metrics = checkpoint_with_metrics(
        _aggregate_rides_by_hour(trips),
        hours=F.count("*"),
        first_day=F.min(epoch_day),
        last_day=F.max(epoch_day),
    )
    days = (
        range(metrics["first_day"], metrics["last_day"] + 1)
        if metrics["hours"]
        else range(0)
    )
    no_rides = F.col("ride_count").isNull()
    stats = (
        F.when(no_rides, 0.0).otherwise(snap_to_zero(c)).alias(c)
        for c in RIDE_STAT_COLUMNS
    )
    return (
        _build_hourly_spine(trips.sparkSession, days)
        .join(hourly_stats, "hour_start", "left")
        .select(
            "ride_date", "hour", F.zeroifnull("ride_count").alias("ride_count"), *stats
        )
    )


def _aggregate_rides_by_hour(trips: DataFrame) -> DataFrame:
    distance_km = haversine(
        ("start_station_latitude", "start_station_longitude"),
        ("end_station_latitude", "end_station_longitude"),
        EARTH_RADIUS_KM,
    )
    aggregates = {"ride_count": F.count("*"), "member_ratio": F.avg("is_member")}
    medians = {}
    for measure, source_col in _MEASURES.items():
        aggregates[f"{measure}_mean"] = F.avg(source_col)
        aggregates[f"{measure}_std"] = F.zeroifnull(F.stddev_samp(source_col))
        medians[f"{measure}_median"] = source_col
    # The raw row count is an upper bound on rides per hour and only needs a single-column scan.
    max_group_size = get_max_group_size(trips, F.window("start_time", "1 hour").start)
    valid_rides = filter_valid_duration_rides(
        trips, distance_km.alias("kilometres"), is_member()
    )
    return aggregate_with_medians(
        valid_rides, ["hour_start"], aggregates, medians, max_group_size
    )


def _build_hourly_spine(spark: SparkSession, days: range) -> DataFrame:
    """Build one row per hour for a range of days since the Unix epoch."""
    hours = spark.range(24 * len(days)).selectExpr(
        f"date_from_unix_date(int(id div 24) + {days.start}) AS ride_date",
        "int(id % 24) AS hour",
    )
    return hours.withColumn("hour_start", at_hour("ride_date", F.col("hour")))
