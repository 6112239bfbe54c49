"""Serving lookup tables built from historical rides: hourly demand profile and station shares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.calendar import day_type
from dockpulse.functions.times import hour_start
from dockpulse.operators.lineage import checkpoint, checkpoint_with_metrics
from dockpulse.operators.ordering import add_global_row_number
from dockpulse.operators.quantiles import describe
from dockpulse.plans.rides import rides
from dockpulse.sources.tables import read_table
from dockpulse.sources.workspace import Workspace

SHARES_PER_PAGE = 5000
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def hour_of_day_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the hourly demand profile for weekdays and weekends and write a JSON lookup."""
    profile = checkpoint(usual_rides(read_table(spark, data_dir, "trips")))
    lookup = {"weekday": {}, "weekend": {}}
    for row in sorted(profile.collect()):
        lookup[row.day_type][row.hour] = row.lookup_rides
    Workspace(spark, out_dir).report("usual_rides", lookup)
    return profile


def station_ride_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the share of all rides by station name and write a JSON lookup and summary."""
    trips = read_table(spark, data_dir, "trips")
    return _write_share_lookup(trips, "station_name", Workspace(spark, out_dir))


def station_id_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the share of all rides by station ID (stable across renames) and write it as JSON."""
    trips = read_table(spark, data_dir, "trips")
    return _write_share_lookup(trips, "station_id", Workspace(spark, out_dir))


def station_share_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise station ride shares with their mean, standard deviation and exact quartiles.

    Station names are weighted equally. Returns one row, or no rows if there are no rides.
    """
    shares = compute_ride_shares(read_table(spark, data_dir, "trips"))
    total_rides = shares.agg(F.sum("rides")).first()[0]
    return (
        describe(shares, ["share"], QUARTILES)
        .filter("n > 0")
        .withColumns({"stations": F.col("n"), "rides": F.lit(total_rides).cast("long")})
        .select("stations", "rides", "mean", "std", "minimum", *QUARTILES, "maximum")
    )


def usual_rides(trips: DataFrame) -> DataFrame:
    """Compute ride count statistics by day type and hour, excluding hours without rides.

    Returns at most 48 rows. Each group has only one count per date, so the built-in median is safe.
    """
    hourly_counts = (
        rides(trips, hour_start("start_time").alias("hour_start"))
        .filter("hour_start IS NOT NULL")
        .groupBy("hour_start")
        .count()
    )
    group_keys = [
        day_type("hour_start").alias("day_type"),
        F.hour("hour_start").alias("hour"),
    ]
    return hourly_counts.groupBy(*group_keys).agg(
        F.count("*").alias("hours_seen"),
        F.avg("count").alias("mean_rides"),
        F.median("count").alias("median_rides"),
        F.stddev_samp("count").alias("std_rides"),
        F.bround(F.avg("count")).cast("long").alias("lookup_rides"),
    )


def compute_ride_shares(trips: DataFrame, key_col: str = "station_name") -> DataFrame:
    """Compute ride counts and shares per start station, keyed by 'station_name' or 'station_id'."""
    pickups = rides(trips, F.col(f"start_{key_col}").alias(key_col))
    counts, metrics = checkpoint_with_metrics(
        pickups.groupBy(key_col).agg(F.count("*").alias("rides")), rides=F.sum("rides")
    )
    return counts.dropna().withColumn("share", F.col("rides") / (metrics["rides"] or 1))


def _write_share_lookup(
    trips: DataFrame, key_col: str, workspace: Workspace
) -> DataFrame:
    """Write the station share lookup and its summary, and return the ranked shares.

    The lookup grows with the network, so it is paginated with one JSON object per line.
    """
    ranked, _ = add_global_row_number(
        compute_ride_shares(trips, key_col), [F.desc("rides"), key_col], "place"
    )
    pages = ranked.groupBy(F.expr(f"(place - 1) div {SHARES_PER_PAGE} AS page")).agg(
        F.expr(
            f"map_from_entries(collect_list(struct({key_col}, round(share, 6)))) AS shares"
        )
    )
    workspace.table(f"{key_col}_shares", "json").write(pages)
    summary = describe(ranked, ["share"], QUARTILES)
    workspace.report(f"{key_col}_shares", summary.drop("column_name").first().asDict())
    return ranked
