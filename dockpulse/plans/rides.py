"""The definition of a valid ride, shared by all jobs that measure demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.numeric import flag
from dockpulse.functions.times import hour_start, seconds_between
from dockpulse.operators.duplicates import deduplicate
from dockpulse.operators.missing import is_complete

REQUIRED_RIDE_COLUMNS = (
    "start_station_name",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
)
MAX_RIDE_MINUTES = 1440


def rides(trips: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``row_no`` and ``columns`` from the first complete record of each ride.

    Columns are projected before deduplication so that no others are shuffled. Trips with a null
    ride id are treated as duplicates of a single ride.
    """
    complete_trips = trips.filter(is_complete(REQUIRED_RIDE_COLUMNS)).select(
        "ride_id", "row_no", *columns
    )
    return deduplicate(complete_trips, ["ride_id"], ["row_no"]).drop("ride_id")


def filter_valid_duration_rides(trips: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``hour_start``, ``minutes`` and ``columns`` for rides with a valid duration."""
    minutes = seconds_between("start_time", "stop_time") / 60
    rides_with_duration = rides(
        trips,
        hour_start("start_time").alias("hour_start"),
        minutes.alias("minutes"),
        *columns,
    )
    return rides_with_duration.filter(
        f"minutes > 0 AND minutes < {MAX_RIDE_MINUTES}"
    ).drop("row_no")


def is_member() -> Column:
    """Return a 0/1 flag for trips made by a member."""
    return flag(F.col("user_type") == "member").alias("is_member")
