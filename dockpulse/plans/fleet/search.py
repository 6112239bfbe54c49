"""Station search by name or location for rider requests."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.functions.geo import EARTH_RADIUS_MILES
from dockpulse.operators.columns import union_all
from dockpulse.operators.joins import skew_safe_join
from dockpulse.operators.neighbours import nearest_sites
from dockpulse.operators.ordering import get_max_group_size, add_group_row_number
from dockpulse.operators.text_search import substring_join
from dockpulse.plans.fleet.status import latest_status
from dockpulse.session import get_shuffle_partitions, map_concurrently
from dockpulse.sources.tables import read_table


def station_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged search to station names in its area by case-insensitive substring.

    Each distinct search term is matched and ranked only once per area.
    """
    searches = (
        read_table(spark, data_dir, "rider_requests")
        .filter("kind = 'search' AND search_text IS NOT NULL")
        .selectExpr("request_id", "area_id", "lower(search_text) AS needle")
    )
    station_names = read_table(spark, data_dir, "stations").selectExpr(
        "area_id", "station_id", "name", "lower(name) AS text"
    )
    join_keys = ["area_id", "needle"]
    matches = substring_join(searches, station_names, ["area_id"], "station_id").drop(
        "text"
    )
    max_matches = get_max_group_size(station_names, "area_id")
    ranked = add_group_row_number(
        matches, join_keys, ["name", "station_id"], "place", max_matches
    )
    # One search can fan out to every station in an area, so repartition evenly before the join.
    searches = searches.repartition(get_shuffle_partitions(spark), "request_id")
    return skew_safe_join(searches, ranked, join_keys, "inner").selectExpr(
        "request_id", "station_id", "name", "int(place) AS place"
    )


def nearest_stations(
    spark: SparkSession, data_dir: str, on_map: int = 8, for_dropoff: int = 5
) -> DataFrame:
    """Find the nearest stations, and the nearest with a free dock, for each rider location."""
    locations = (
        read_table(spark, data_dir, "rider_requests")
        .filter("kind = 'nearest' AND lat IS NOT NULL AND lon IS NOT NULL")
        .withColumnRenamed("request_id", "point")
    )
    stations = read_table(spark, data_dir, "stations")
    status = latest_status(read_table(spark, data_dir, "station_status"))
    available = stations.join(
        status.filter("num_docks_available > 0"), "station_id", "left_semi"
    )
    list_specs = {"map": (stations, on_map), "dropoff": (available, for_dropoff)}

    def find_nearest(list_name: str) -> DataFrame:
        candidates, limit = list_specs[list_name]
        sites = candidates.withColumnRenamed("station_id", "site")
        return nearest_sites(locations, sites, limit, EARTH_RADIUS_MILES).selectExpr(
            "point AS request_id",
            f"'{list_name}' AS list_name",
            "place",
            "site AS station_id",
            "distance AS distance_miles",
        )

    return union_all(map_concurrently(spark, find_nearest, list_specs))
