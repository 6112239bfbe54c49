"""Ride counts by origin-destination station pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.lineage import checkpoint_with_metrics
from dockpulse.operators.ordering import add_global_row_number, add_group_row_number
from dockpulse.plans.rides import rides
from dockpulse.sources.tables import read_table

START = "start_station_name"
END = "end_station_name"


def popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by ride count, overall and per start station.

    A route is an ordered pair of exact station names, which also break ties. ``share`` is the
    route's fraction of all rides. ``return_rides`` counts rides in the reverse direction, showing
    how much of the traffic rebalances naturally.
    """
    counts = count_rides_by_route(read_table(spark, data_dir, "trips"))
    counts, metrics = checkpoint_with_metrics(counts, rides=F.sum("rides"))
    share = (F.col("rides") / (metrics["rides"] or 1)).alias("share")
    routes = counts.select(START, END, "rides", share, "return_rides")
    ranked, route_count = add_global_row_number(
        routes, [F.desc("rides"), START, END], "place"
    )
    return add_group_row_number(ranked, [START], ["place"], "start_place", route_count)


def count_rides_by_route(trips: DataFrame) -> DataFrame:
    """Count ``rides`` and reverse-direction ``return_rides`` for each route with rides.

    Both directions are aggregated under one key to avoid a self-join. A round trip counts as its
    own return.
    """
    start, end = F.col(START), F.col(END)
    pair_counts = (
        rides(trips, START, END)
        .groupBy(F.least(start, end).alias("low"), F.greatest(start, end).alias("high"))
        .agg(
            F.count_if(start <= end).alias("there"),
            F.count_if(start >= end).alias("back"),
        )
    )
    unpivot_expr = f"""stack(2, low, high, there, back, high, low, if(low = high, 0, back), there)
                     AS ({START}, {END}, rides, return_rides)"""
    return pair_counts.selectExpr(unpivot_expr).filter("rides > 0")
