"""Batch demand estimates for rider requests and stations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.calendar import day_type
from dockpulse.functions.parsing import parse_iso_minute
from dockpulse.functions.times import hour_start, add_hours
from dockpulse.functions.weather import (
    demand_multiplier,
    celsius_to_fahrenheit,
    mm_to_inches,
)
from dockpulse.operators.duplicates import deduplicate
from dockpulse.operators.lineage import observe_metrics
from dockpulse.plans.demand.lookups import compute_ride_shares, usual_rides
from dockpulse.sources.tables import read_table
from dockpulse.sources.workspace import Workspace

UTC_OFFSET_HOURS = -5
ASSUMED_TEMPERATURE = 15.0
UNKNOWN_STATION_SHARE = 0.005


def request_demand_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate demand for logged requests from the hourly profile, adjusted for weather.

    Requests without a station ID are rejected and written to the output directory.
    """
    requests = read_table(spark, data_dir, "rider_requests")
    valid_requests, _ = validate_requests(requests, Workspace(spark, out_dir))
    return estimate_demand(
        valid_requests, usual_rides(read_table(spark, data_dir, "trips"))
    )


def station_demand_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the latest network forecast to stations by their historical share of rides."""
    return allocate_demand(
        read_table(spark, data_dir, "stations"),
        compute_ride_shares(read_table(spark, data_dir, "trips")),
        get_latest_network_forecast(read_table(spark, data_dir, "prediction_log")),
    )


def requested_local_time(utc_offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Resolve a request's ``for_time`` to a local timestamp.

    Values ending in Z are UTC; all others are already local. A null or empty value falls back to
    ``received_at`` in local time. An unparseable value falls back to ``received_at`` as logged,
    without applying the offset.
    """
    raw = F.col("for_time")
    parsed = parse_iso_minute("for_time")
    return F.coalesce(
        F.when(raw.endswith("Z"), add_hours(parsed, utc_offset_hours)).otherwise(
            parsed
        ),
        F.when(raw != "", F.col("received_at")),
        add_hours("received_at", utc_offset_hours),
    )


def validate_requests(
    requests: DataFrame, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Return the demand requests that have a station ID and the count of those that do not.

    Rejected requests are written to the ``refused_requests`` table.
    """
    requests = requests.filter("kind = 'predict'")
    rejected = requests.filter("station_id IS NULL OR station_id = ''").selectExpr(
        "request_id", "area_id", "received_at", "'no station given' AS reason"
    )
    rejected, observation = observe_metrics(rejected, rows=F.count("*"))
    workspace.table("refused_requests", "json").write(rejected)
    return requests.filter("station_id != ''"), observation.get["rows"]


def enrich_requests(requests: DataFrame, profile: DataFrame) -> DataFrame:
    """Add ``local_hour``, look up its ``base_rides`` in the profile and fill missing weather."""
    return (
        requests.withColumn("local_hour", hour_start(requested_local_time()))
        .withColumns({"day_type": day_type("local_hour"), "hour": F.hour("local_hour")})
        # Broadcast the profile, which has at most 48 rows.
        .join(F.broadcast(profile), ["day_type", "hour"], "left")
        .select(
            *requests.columns,
            "local_hour",
            F.zeroifnull("lookup_rides").alias("base_rides")
        )
        .fillna({"temperature": ASSUMED_TEMPERATURE, "precipitation": 0.0})
    )


def estimate_demand(requests: DataFrame, profile: DataFrame) -> DataFrame:
    """Estimate network-wide rides for each request from the ``usual_rides`` profile."""
    temperature = F.col("temperature")
    precipitation = F.col("precipitation")
    multiplier = demand_multiplier(temperature, precipitation)
    return enrich_requests(requests, profile).select(
        "request_id",
        "local_hour",
        "base_rides",
        multiplier.cast("double").alias("multiplier"),
        F.round(F.col("base_rides") * multiplier).cast("long").alias("system_rides"),
        celsius_to_fahrenheit(temperature).alias("temp_f"),
        mm_to_inches(precipitation).alias("precip_in"),
    )


def get_latest_network_forecast(log: DataFrame) -> float:
    """Sum the latest prediction for each area."""
    order_by = ["target_hour", "prediction_id"]
    predictions = log.filter("predicted IS NOT NULL").select(
        "area_id", *order_by, "predicted"
    )
    latest = deduplicate(predictions, ["area_id"], order_by, keep="last")
    return latest.agg(F.sum("predicted")).first()[0] or 0.0


def allocate_demand(
    stations: DataFrame, shares: DataFrame, network_rides: float
) -> DataFrame:
    """Allocate ``network_rides`` to stations by their share of rides.

    Shares are matched on exact station name, then case-insensitively. Unmatched stations default
    to ``UNKNOWN_STATION_SHARE``.
    """
    exact_shares = shares.selectExpr("station_name AS name", "share AS exact")
    case_insensitive_shares = shares.groupBy(
        F.lower("station_name").alias("lowered")
    ).agg(F.max("share").alias("caseless"))
    match_type = (
        F.when(F.col("exact").isNotNull(), "exact")
        .when(F.col("caseless").isNotNull(), "caseless")
        .otherwise("default")
    )
    share = F.coalesce("exact", "caseless", F.lit(UNKNOWN_STATION_SHARE))
    system_rides = F.lit(max(network_rides, 0.0))
    return (
        stations.selectExpr(
            "station_id", "trim(name) AS name", "lower(trim(name)) AS lowered"
        )
        .join(exact_shares, "name", "left")
        .join(case_insensitive_shares, "lowered", "left")
        .select(
            "station_id",
            match_type.alias("matched"),
            share.alias("share"),
            system_rides.alias("system_rides"),
            F.round(system_rides * share).cast("long").alias("predicted_demand"),
            F.lit("medium" if network_rides < 0 else "high").alias("confidence"),
        )
    )
