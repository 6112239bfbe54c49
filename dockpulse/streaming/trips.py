"""Streaming jobs for archive ingestion, hourly demand and trip deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.times import hour_start
from dockpulse.plans.ingest.trip_store import (
    to_store_schema,
    upsert_trips,
    filter_archives_by_year,
    trip_store,
)
from dockpulse.plans.rides import is_member
from dockpulse.sources.archives import archive_records, decode_archives
from dockpulse.sources.tables import TRIP_COLUMNS, read_table_stream
from dockpulse.sources.workspace import Workspace
from dockpulse.streaming.runner import (
    upsert_aggregates,
    to_month_key,
    run_available_now,
)

OUTPUT_COLUMNS = (
    "row_no",
    "ride_id",
    "start_time",
    "stop_time",
    "start_station_id",
    "end_station_id",
    "user_type",
)


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert new archives into the trip store, keeping the latest published record per ride."""
    store = trip_store(Workspace(spark, out_dir))
    archives = filter_archives_by_year(
        read_table_stream(spark, data_dir, "trip_archives", files_per_batch)
    )
    trips = to_store_schema(archive_records(decode_archives(archives)))
    run_available_now(trips, store, lambda batch_df, _: upsert_trips(store, batch_df))
    return store.read().selectExpr(
        "origin AS archive_name", "origin_no AS record_no", *TRIP_COLUMNS
    )


def stream_hourly_station_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly pickup counts per station, updating past hours for late-arriving trips."""
    table = Workspace(spark, out_dir).table("hourly_station_demand", split_by="month")
    pickups = (
        read_table_stream(spark, data_dir, "trips", files_per_batch)
        .filter("start_time IS NOT NULL AND start_station_id IS NOT NULL")
        .select(
            F.col("start_station_id").alias("station_id"),
            hour_start("start_time").alias("hour_start"),
            is_member(),
        )
    )
    keys = ["station_id", "hour_start"]
    merge_funcs = {"pickups": F.sum, "member_pickups": F.sum}

    def upsert_pickup_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy(*keys).agg(
            F.count("*").alias("pickups"), F.sum("is_member").alias("member_pickups")
        )
        upsert_aggregates(
            table, counts, keys, merge_funcs, to_month_key("hour_start"), batch_id
        )

    run_available_now(pickups, table, upsert_pickup_counts)
    return table.read()


def stream_trip_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the first record for each ride id to a table, plus all trips with a null ride id.

    Streaming ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch, so a
    stateful aggregation tracks the earliest record instead. Each batch updates state only for the
    ride ids it contains and emits those not seen in an earlier batch.
    """
    table = Workspace(spark, out_dir).table("first_deliveries")
    trips = read_table_stream(spark, data_dir, "trips", files_per_batch).select(
        *OUTPUT_COLUMNS
    )
    # In a stream, current_timestamp() is the batch time, which Spark logs and reuses on replay.
    keyed_trips = trips.filter("ride_id IS NOT NULL").withColumn(
        "batch_time", F.current_timestamp()
    )
    new_rides = (
        keyed_trips.groupBy("ride_id")
        .agg(
            F.min(F.struct("batch_time", *OUTPUT_COLUMNS)).alias("first"),
            F.max("batch_time").alias("last_seen"),
        )
        .filter("first.batch_time = last_seen")
        .select("first.*")
    )
    deduped = new_rides.select(*OUTPUT_COLUMNS).union(trips.filter("ride_id IS NULL"))
    run_available_now(
        deduped,
        table,
        lambda batch_df, batch_id: table.append(batch_df, batch=batch_id),
        "update",
    )
    return table.read()
