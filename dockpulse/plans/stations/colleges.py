"""College proximity features and ride counts for each station."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.geo import EARTH_RADIUS_KM
from dockpulse.operators.lineage import checkpoint
from dockpulse.operators.neighbours import nearest_sites, totals_within
from dockpulse.plans.quality.cleaning import clean_colleges
from dockpulse.plans.rides import rides
from dockpulse.session import run_concurrently
from dockpulse.sources.tables import read_table


def station_college_features(
    spark: SparkSession, data_dir: str, within_km: float = 1.0
) -> DataFrame:
    """Return each listed station's nearest college, nearby colleges and students, and ride count.

    The nearest college search has no distance limit and breaks ties by lowest id. A college is
    counted for every station within ``within_km`` of it. Density is per square kilometre.
    """
    if within_km <= 0:
        raise ValueError("within_km must be positive")
    stations = read_table(spark, data_dir, "stations").withColumnRenamed(
        "station_id", "point"
    )
    college_locations = checkpoint(
        get_college_locations(read_table(spark, data_dir, "colleges"))
    )
    sum_columns = ["colleges", "students"]
    nearest_college, nearby_totals = run_concurrently(
        spark,
        lambda: nearest_sites(stations, college_locations, 1, EARTH_RADIUS_KM),
        lambda: totals_within(
            stations, college_locations, sum_columns, EARTH_RADIUS_KM, within_km
        ),
    )
    departures = rides(
        read_table(spark, data_dir, "trips"), F.col("start_station_id").alias("point")
    )
    college_count, student_count = map(F.zeroifnull, sum_columns)
    return (
        stations.join(nearest_college, "point", "left")
        .join(nearby_totals, "point", "left")
        .join(departures.groupBy("point").count(), "point", "left")
        .select(
            F.col("point").alias("station_id"),
            F.col("site").alias("nearest_objectid"),
            F.col("distance").alias("nearest_km"),
            college_count.alias("colleges_near"),
            (college_count > 0).alias("near_any_college"),
            student_count.alias("students_near"),
            (student_count / (math.pi * within_km**2)).alias("student_density"),
            F.zeroifnull("count").alias("rides"),
        )
    )


def get_college_locations(colleges: DataFrame) -> DataFrame:
    """Return the cleaned colleges as sites, excluding those with imputed coordinates."""
    has_coordinates = F.expr("latitude IS NOT NULL AND longitude IS NOT NULL")
    return (
        clean_colleges(colleges.withColumn("located", has_coordinates))
        .filter("located")
        .selectExpr(
            "objectid AS site",
            "latitude AS lat",
            "longitude AS lon",
            "1 AS colleges",
            "numstudent AS students",
        )
    )
