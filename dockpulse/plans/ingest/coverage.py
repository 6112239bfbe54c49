"""Date coverage statistics for trip tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.times import day_of


def compute_yearly_coverage(trips: DataFrame) -> DataFrame:
    """Return the trip count, date range and reconciliation totals per start year (0 if unknown).

    All-null columns may be missing from the input, as they are in exported yearly files.
    """
    dtypes = {
        "start_time": "timestamp_ntz",
        "bike_id": "string",
        "start_station_name": "string",
    }
    missing = {
        name: F.lit(None).cast(dtypes[name])
        for name in dtypes.keys() - set(trips.columns)
    }
    return (
        trips.withColumns(missing)
        .groupBy(F.zeroifnull(F.year("start_time")).alias("year"))
        .agg(
            F.count("*").alias("trips"),
            day_of(F.min("start_time")).alias("first_date"),
            day_of(F.max("start_time")).alias("last_date"),
            F.count_if(F.col("bike_id") != "").alias("with_bike_id"),
            F.zeroifnull(F.sum(F.length("start_station_name"))).alias("name_chars"),
        )
    )
