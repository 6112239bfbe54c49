"""The trip store: the latest record per ride from the published archives, partitioned by year.

Every row keeps its source metadata, which makes upserts idempotent and order-independent. A run
that fails between the upsert and the ledger update can safely be retried.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.parsing import month_in_name, year_in_name
from dockpulse.functions.times import moment
from dockpulse.operators import joins
from dockpulse.operators.columns import union_all
from dockpulse.operators.duplicates import deduplicate
from dockpulse.operators.joins import broadcast_if_fits, total_bytes
from dockpulse.operators.lineage import checkpoint_with_metrics
from dockpulse.sources.archives import (
    archive_records,
    get_archive_results,
    decode_archives,
)
from dockpulse.sources.tables import TRIP_COLUMNS, read_table
from dockpulse.sources.workspace import Table, Workspace

INGEST_YEARS = (2024, 2025)

# Rows that seeded the store have a null publication time, so they sort first.
DELIVERY_ORDER = ("published_at", "origin", "origin_no")
PARTITION_YEAR_EXPR = "coalesce(year(start_time), 0)"

_STORED_COLUMNS = (*DELIVERY_ORDER, *TRIP_COLUMNS)
_DELIVERY_ORDER_EXPR = f"struct({', '.join(DELIVERY_ORDER)})"
# Rows without a ride ID are keyed by source and position, so each counts as a distinct ride.
_RIDE_KEY_EXPR = (
    "coalesce(ride_id || ':id', origin_no || ':' || origin || ':row') AS _ride"
)


@dataclass(frozen=True)
class IngestSummary:
    """Archive and row counts for a single ingestion run."""

    found: int
    skipped: int
    processed: int
    rows_added: int
    errors: int


def trip_incremental_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly published archives into the trip store, keeping the latest record per ride."""
    workspace = Workspace(spark, out_dir)
    archives = read_table(spark, data_dir, "trip_archives")
    ingest_new_archives(
        archives, workspace, initial_trips=read_table(spark, data_dir, "trips")
    )
    return trip_store(workspace).read().drop("published_at")


def archive_ledger_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    paused_at: date = date(2025, 1, 1),
) -> DataFrame:
    """Ingest archives published before ``paused_at``, resume, and report on the resumed run."""
    workspace = Workspace(spark, out_dir)
    archives = read_table(spark, data_dir, "trip_archives")
    ingest_new_archives(
        archives.filter(F.col("published_at") < moment(paused_at)), workspace
    )
    outcomes, _ = ingest_new_archives(archives, workspace)
    return outcomes


def trip_store(workspace: Workspace) -> Table:
    """Return the workspace's trip store. Rides without a start time go in the year 0 partition."""
    return workspace.table("raw/trips", split_by="start_year")


def filter_archives_by_year(
    archives: DataFrame, years: Sequence[int] = INGEST_YEARS
) -> DataFrame:
    """Return the archives whose name contains one of the given years."""
    return archives.filter(F.col("archive_name").rlike("|".join(map(str, years))))


def to_store_schema(records: DataFrame) -> DataFrame:
    """Rename archive record columns to match the trip store schema."""
    return records.withColumnsRenamed(
        {"archive_name": "origin", "record_no": "origin_no"}
    )


def ingest_new_archives(
    archives: DataFrame,
    workspace: Workspace,
    initial_trips: DataFrame | None = None,
    years: Sequence[int] = INGEST_YEARS,
) -> tuple[DataFrame, IngestSummary]:
    """Upsert the archives not yet in the ledger, and return per-archive outcomes and a summary.

    ``initial_trips`` seeds the store if it does not exist yet. An unreadable archive is recorded as
    a failure and left out of the ledger, so the next run retries it.
    """
    store = trip_store(workspace)
    ledger = workspace.table("ledger")
    matching_archives = filter_archives_by_year(archives, years)
    decoded, metrics = checkpoint_with_metrics(
        decode_archives(_filter_unprocessed_archives(matching_archives, ledger)),
        opened=F.count("records"),
        records=F.count("record_no"),
        errors=F.count("error"),
    )

    updates = to_store_schema(archive_records(decoded))
    if initial_trips is not None and not store.exists():
        seed_trips = initial_trips.selectExpr(
            "'store' AS origin", "row_no AS origin_no", *TRIP_COLUMNS
        )
        updates = union_all([updates, seed_trips])
    if metrics["records"] or not store.exists():
        upsert_trips(store, updates, cheap_to_read=True)

    results = get_archive_results(decoded)
    entries = results.withColumn("collected_at", F.current_timestamp())
    processed_count = metrics["opened"] - metrics["errors"]
    if processed_count:
        ledger.append(entries.filter("error IS NULL").drop("error").hint("rebalance"))
    if metrics["errors"]:
        failures = entries.filter("error IS NOT NULL").drop("records").hint("rebalance")
        workspace.table("archive_failures").append(failures)
    found_count = matching_archives.count()
    summary = IngestSummary(
        found_count,
        found_count - metrics["opened"],
        processed_count,
        metrics["records"],
        metrics["errors"],
    )
    workspace.report("collection", asdict(summary))
    return _build_archive_outcomes(matching_archives, results), summary


def upsert_trips(store: Table, updates: DataFrame, cheap_to_read: bool = False) -> None:
    """Upsert ``updates`` into the store, rewriting only the affected year partitions.

    With ``cheap_to_read``, the initial load scans the input three times to avoid a shuffle.
    """
    keyed_trips = updates.selectExpr(*_STORED_COLUMNS, _RIDE_KEY_EXPR)
    if not store.exists():
        latest = (
            _deduplicate_mostly_unique_rides(keyed_trips)
            if cheap_to_read
            else _deduplicate_rides(keyed_trips)
        )
        store.write(_sort_for_write(latest))
        return

    latest = _deduplicate_rides(keyed_trips)
    latest, metrics = checkpoint_with_metrics(
        latest, key_bytes=total_bytes(latest.select("_ride"))
    )
    # Broadcast a small batch's keys so the store's key columns are scanned without a shuffle.
    incoming_keys = broadcast_if_fits(latest.select("_ride"), metrics["key_bytes"])
    existing = (
        store.read()
        .selectExpr(
            _RIDE_KEY_EXPR,
            f"{_DELIVERY_ORDER_EXPR} AS stored_delivery",
            f"{PARTITION_YEAR_EXPR} AS stored_year",
        )
        .join(incoming_keys, "_ride", "left_semi")
    )
    upserts, affected_years = checkpoint_with_metrics(
        latest.join(existing, "_ride", "left").filter(
            f"stored_delivery IS NULL OR stored_delivery < {_DELIVERY_ORDER_EXPR}"
        ),
        gaining=F.expr(f"collect_set({PARTITION_YEAR_EXPR})"),
        losing=F.collect_set("stored_year"),
    )
    years = sorted({*affected_years["gaining"], *affected_years["losing"]})
    if years:
        upsert_keys = broadcast_if_fits(upserts.select("_ride"), metrics["key_bytes"])
        unchanged = (
            store.read(years)
            .selectExpr("*", _RIDE_KEY_EXPR)
            .join(upsert_keys, "_ride", "left_anti")
        )
        store.write(_sort_for_write(union_all([unchanged, upserts])), replacing=years)


def _filter_unprocessed_archives(archives: DataFrame, ledger: Table) -> DataFrame:
    """Return the archives that are not in the ledger.

    Names are compared first to avoid reading or shuffling the content of old archives.
    """
    if not ledger.exists():
        return archives
    names = archives.select("archive_name", "published_at")
    unprocessed, metrics = checkpoint_with_metrics(
        names.join(ledger.read(), "archive_name", "left_anti"),
        oldest=F.min("published_at").cast("string"),
        size=total_bytes(names),
    )
    recent = archives.filter(F.col("published_at") >= moment(metrics["oldest"]))
    return recent.join(
        broadcast_if_fits(unprocessed, metrics["size"]), "archive_name", "left_semi"
    )


def _deduplicate_mostly_unique_rides(keyed_trips: DataFrame) -> DataFrame:
    """Return the latest record per ride, shuffling only duplicated rides when there are few."""
    key_hash = F.xxhash64("_ride")
    duplicate_hashes = (
        keyed_trips.groupBy(key_hash.alias("_hash"))
        .count()
        .filter("count > 1")
        .select("_hash")
    )
    duplicate_hashes, metrics = checkpoint_with_metrics(
        duplicate_hashes, size=total_bytes(duplicate_hashes)
    )
    if metrics["size"] > joins.BROADCAST_BYTES:
        return _deduplicate_rides(keyed_trips)
    unique_trips, duplicate_trips = (
        keyed_trips.join(F.broadcast(duplicate_hashes), key_hash == F.col("_hash"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_trips.unionByName(_deduplicate_rides(duplicate_trips))


def _deduplicate_rides(keyed_trips: DataFrame) -> DataFrame:
    return deduplicate(keyed_trips, ["_ride"], DELIVERY_ORDER, keep="last")


def _sort_for_write(trips: DataFrame) -> DataFrame:
    """Cluster output files by day and sort them by start time. Spark splits skewed days."""
    return (
        trips.selectExpr(
            *_STORED_COLUMNS,
            f"{PARTITION_YEAR_EXPR} AS start_year",
            "date(start_time) AS day",
        )
        .hint("rebalance", "day")
        .drop("day")
        .sortWithinPartitions("start_year", "start_time")
    )


def _build_archive_outcomes(archives: DataFrame, results: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.col("error").isNotNull(), "failed")
        .when(F.col("records").isNull(), "skipped")
        .when(F.col("records") == 0, "empty")
        .otherwise("processed")
    )
    return archives.join(results, "archive_name", "left").select(
        "archive_name",
        outcome.alias("outcome"),
        F.zeroifnull("records").alias("rows_added"),
        year_in_name("archive_name").alias("year"),
        month_in_name("archive_name").alias("month"),
    )
