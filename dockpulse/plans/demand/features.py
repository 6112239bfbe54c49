"""Feature matrix for the network-wide demand model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.functions.calendar import encode_cyclic, period_flags
from dockpulse.functions.weather import weather_flags
from dockpulse.operators.columns import alias_columns
from dockpulse.operators.lineage import checkpoint
from dockpulse.plans.demand.hourly import RIDE_STAT_COLUMNS, aggregate_hourly_demand
from dockpulse.plans.ingest.weather import aggregate_daily_weather
from dockpulse.plans.quality.cleaning import clean_weather
from dockpulse.session import run_concurrently
from dockpulse.sources.tables import read_table

CALENDAR_FEATURES = ("hour", "day_of_week", "month", "year", "day")
CYCLIC_FEATURES = (
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
)
PERIOD_FLAGS = (
    "is_morning_rush",
    "is_evening_rush",
    "is_night",
    "is_midday",
    "is_weekend",
    "weekend_night",
    "weekday_morning_rush",
    "weekday_evening_rush",
)
WEATHER_FEATURES = ("tmax", "tmin", "prcp", "temp_range", "temp_avg")
WEATHER_FLAGS = ("is_rainy", "is_heavy_rain", "is_cold", "is_hot")
# Lag offsets and rolling window sizes, in rows. Rolling windows cover only preceding rows.
LAGS = {
    "rides_last_hour": 1,
    "rides_same_hour_yesterday": 24,
    "rides_same_hour_last_week": 168,
}
ROLLING_MEANS = {"rides_rolling_3h": 3, "rides_rolling_24h": 24}

_FORECAST_TIME_FEATURES = (
    *CALENDAR_FEATURES,
    *CYCLIC_FEATURES,
    *PERIOD_FLAGS,
    *WEATHER_FEATURES,
    *WEATHER_FLAGS,
    *LAGS,
    *ROLLING_MEANS,
)
FEATURES = (*_FORECAST_TIME_FEATURES, *RIDE_STAT_COLUMNS)
FLAG_FEATURES = (*PERIOD_FLAGS, *WEATHER_FLAGS)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in FLAG_FEATURES)


def demand_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly ride counts with 40 calendar, weather, lag and ride features from raw tables."""
    observations = read_table(spark, data_dir, "weather_observations")
    hourly, weather = run_concurrently(
        spark,
        lambda: aggregate_hourly_demand(read_table(spark, data_dir, "trips")),
        lambda: checkpoint(clean_weather(aggregate_daily_weather(observations))),
    )
    return build_feature_matrix(hourly, weather)


def build_feature_matrix(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the features to the gap-free hourly table, dropping dates without weather data.

    Lags are offsets over the remaining rows, not clock hours.
    """
    time_window = Window.partitionBy("block").orderBy("ride_date", "hour")
    lag_features = {
        name: F.lag("ride_count", offset, 0).over(time_window)
        for name, offset in LAGS.items()
    }
    lag_features |= {
        name: F.zeroifnull(
            F.avg("ride_count").over(time_window.rowsBetween(-window_size, -1))
        )
        for name, window_size in ROLLING_MEANS.items()
    }
    hourly_features = (
        hourly.join(_assign_year_blocks(weather), "ride_date")
        .select("*", *alias_columns(lag_features))
        .filter("block = year(ride_date)")
        .selectExpr("*", "(tmax + tmin) / 2 AS temp_avg")
    )
    columns = ("ride_date", *_FORECAST_TIME_FEATURES, "ride_count", *RIDE_STAT_COLUMNS)
    return add_derived_features(hourly_features).select(*columns)


def add_derived_features(hourly: DataFrame) -> DataFrame:
    """Add features derived from ``ride_date``, ``hour`` and weather, for training and serving."""
    return (
        hourly.selectExpr(
            "*",
            "weekday(ride_date) AS day_of_week",
            "month(ride_date) AS month",
            "year(ride_date) AS year",
            "day(ride_date) AS day",
            "tmax - tmin AS temp_range",
        )
        .withColumns(
            encode_cyclic("hour", "hour", 24)
            | encode_cyclic("dow", "day_of_week", 7)
            | encode_cyclic("month", "month", 12)
            | period_flags()
            | weather_flags()
        )
        .selectExpr(
            "*",
            "is_weekend * is_night AS weekend_night",
            "(1 - is_weekend) * is_morning_rush AS weekday_morning_rush",
            "(1 - is_weekend) * is_evening_rush AS weekday_evening_rush",
        )
    )


def _assign_year_blocks(weather: DataFrame) -> DataFrame:
    """Assign dates with complete weather data to a yearly ``block`` to compute lags in parallel.

    The last dates of each year are replicated into every later block as lookback for its lags.
    """
    daily_weather = weather.selectExpr(
        "obs_date AS ride_date", "tmax", "tmin", "prcp"
    ).dropna()
    year = F.year("ride_date")
    max_year = daily_weather.agg(F.max(year)).first()[0]
    recency_rank = F.row_number().over(
        Window.partitionBy(year).orderBy(F.desc("ride_date"))
    )
    is_lookback = recency_rank <= max(LAGS.values()) // 24
    daily_weather = daily_weather.withColumn(
        "last_block", F.when(is_lookback, max_year).otherwise(year)
    )
    return daily_weather.withColumn("block", F.explode(F.sequence(year, "last_block")))
