"""A compact feature table for the busiest stations, built directly from the raw trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.functions.calendar import (
    EVENING_RUSH,
    MORNING_RUSH,
    EARLY_MORNING,
    WEEKEND,
    membership_flag,
)
from dockpulse.functions.times import hour_start, seconds_between
from dockpulse.sources.tables import read_table

LAGS = (1, 2, 3, 24)
ROLLING_WINDOW_SIZES = (6, 24)


def top_station_departure_features(
    spark: SparkSession, data_dir: str, stations: int = 10
) -> DataFrame:
    """Return the busiest stations' hourly departures with lags and rolling and historical means."""
    trips = read_table(spark, data_dir, "trips")
    return build_departure_features(
        trips.filter(
            F.col("start_station_id").isin(get_busiest_stations(trips, stations))
        )
    )


def get_busiest_stations(trips: DataFrame, top_n: int) -> list[str]:
    """Return the ids of the stations with the most departures, breaking ties by lowest id."""
    totals = (
        trips.filter("start_station_id IS NOT NULL").groupBy("start_station_id").count()
    )
    top_stations = totals.orderBy(F.desc("count"), "start_station_id").limit(top_n)
    return [row.start_station_id for row in top_stations.collect()]


def build_departure_features(trips: DataFrame) -> DataFrame:
    """Build features for each station-hour with departures, dropping rows with incomplete lags."""
    hourly = (
        trips.filter("start_time IS NOT NULL")
        .groupBy(
            F.col("start_station_id").alias("station_id"),
            hour_start("start_time").alias("hour_start"),
        )
        .agg(
            F.count("*").alias("departures"),
            F.avg(seconds_between("start_time", "stop_time")).alias("avg_seconds"),
        )
    )
    hour = F.hour("hour_start")
    weekday = F.weekday("hour_start")
    station_window = Window.partitionBy("station_id").orderBy("hour_start")
    hour_of_week_window = Window.partitionBy("station_id", hour, weekday)
    mean = F.avg("departures")
    return hourly.select(
        "*",
        *(F.lag("departures", n).over(station_window).alias(f"lag_{n}") for n in LAGS),
        *(
            mean.over(station_window.rowsBetween(1 - n, 0)).alias(f"rolling_{n}")
            for n in ROLLING_WINDOW_SIZES
        ),
        mean.over(hour_of_week_window).alias("historical_avg"),
        hour.alias("hour"),
        weekday.alias("day_of_week"),
        membership_flag(weekday, WEEKEND).alias("is_weekend"),
        membership_flag(hour, MORNING_RUSH + EVENING_RUSH).alias("is_rush_hour"),
        membership_flag(hour, EARLY_MORNING).alias("is_night"),
    ).filter(f"lag_{max(LAGS)} IS NOT NULL AND avg_seconds IS NOT NULL")
