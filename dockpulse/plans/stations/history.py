"""Recent pickup and dropoff counts per station, for charts. Trips are not cleaned or deduplicated.

The lookback window ends at the latest start time in the data rather than the current time, because
rides are published weeks after they happen.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.times import day_of, hour_start, moment, add_hours, week_start
from dockpulse.operators.columns import union_all
from dockpulse.session import get_shuffle_partitions
from dockpulse.sources.tables import read_table

_COUNT_COLUMNS = ["pickups", "dropoffs", "total"]


class Resolution(NamedTuple):
    """Time bucket granularity. If ``step`` is set, buckets without trips are zero-filled."""

    column: str
    bucket: Callable[[Column | str], Column]
    step: str | None


HOURLY = Resolution("hour_start", hour_start, "INTERVAL 1 HOUR")
DAILY = Resolution("ride_date", day_of, "INTERVAL 1 DAY")
WEEKLY = Resolution("week_start", week_start, None)


def station_history_hourly(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Count hourly pickups and dropoffs per station over the last ``days`` days, zero-filled."""
    return build_station_history(read_table(spark, data_dir, "trips"), HOURLY, days)


def station_history_daily(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Count daily pickups and dropoffs per station over the last ``days`` days, zero-filled."""
    return build_station_history(read_table(spark, data_dir, "trips"), DAILY, days)


def station_history_weekly(
    spark: SparkSession, data_dir: str, weeks: int = 12
) -> DataFrame:
    """Count pickups and dropoffs per station and non-empty week over the last ``weeks`` weeks."""
    return build_station_history(
        read_table(spark, data_dir, "trips"), WEEKLY, 7 * weeks
    )


def build_station_history(
    trips: DataFrame, resolution: Resolution, days: int
) -> DataFrame:
    """Aggregate counts per station and bucket over exactly ``days`` days, bounds inclusive."""
    # Literal bounds let the scan skip files outside the window.
    window_end = moment(trips.agg(F.max("start_time").cast("string")).first()[0])
    window_start = add_hours(window_end, -24 * days)
    counts = (
        trips.filter(
            F.col("start_time").between(window_start, window_end)
            | F.col("stop_time").between(window_start, window_end)
        )
        .selectExpr(
            """stack(2, true, start_station_id, start_time, false, end_station_id, stop_time)
               AS (is_pickup, station_id, time)"""
        )
        .filter(
            F.col("station_id").isNotNull()
            & F.col("time").between(window_start, window_end)
        )
        .groupBy("station_id", resolution.bucket("time").alias(resolution.column))
        .agg(
            F.expr("count_if(is_pickup)"),
            F.expr("count_if(NOT is_pickup)"),
            F.count("*"),
        )
        .toDF("station_id", resolution.column, *_COUNT_COLUMNS)
    )
    if resolution.step is None:
        return counts

    buckets = F.sequence(
        *map(resolution.bucket, (window_start, window_end)), F.expr(resolution.step)
    )
    return _zero_fill_buckets(counts, trips, resolution.column, buckets)


def _zero_fill_buckets(
    counts: DataFrame, trips: DataFrame, bucket_column: str, buckets: Column
) -> DataFrame:
    """Return every bucket for every station in ``trips``, filling missing counts with zero.

    Each station's sparse counts are collected into a map before the buckets are exploded, so the
    zero rows, which make up most of the result, are never shuffled.
    """
    stations = (
        trips.selectExpr(
            "explode(array(start_station_id, end_station_id)) AS station_id"
        )
        .filter("station_id IS NOT NULL")
        .distinct()
    )
    map_entry = F.when(
        F.col(bucket_column).isNotNull(),
        F.struct(bucket_column, F.struct(*_COUNT_COLUMNS)),
    )
    return (
        union_all([stations, counts])
        .repartition(get_shuffle_partitions(trips.sparkSession), "station_id")
        .groupBy("station_id")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("counted"))
        .withColumn(bucket_column, F.explode(buckets))
        .withColumn("found", F.col("counted")[F.col(bucket_column)])
        .select(
            "station_id",
            bucket_column,
            *(F.zeroifnull(f"found.{name}").alias(name) for name in _COUNT_COLUMNS),
        )
    )
