"""Incremental cleaning of the trip store, rewriting only the year partitions that change.

Ride IDs are unique in the store, so there are only two cross-partition dependencies: station ID
assignment, and which of the trips with a null ride ID survives deduplication. A small per-year
summary resolves both without reading unchanged partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.operators.columns import union_all
from dockpulse.operators.lineage import checkpoint
from dockpulse.operators.missing import drop_incomplete_rows
from dockpulse.plans.ingest.trip_store import DELIVERY_ORDER, PARTITION_YEAR_EXPR
from dockpulse.plans.quality.cleaning import (
    clean_trips,
    get_first_occurrences,
    get_station_name_occurrences,
    assign_station_ids,
    write_cleaned_dataset,
    count_trips,
)
from dockpulse.plans.rides import REQUIRED_RIDE_COLUMNS
from dockpulse.sources.storage import generate_unique_name
from dockpulse.sources.workspace import Table, Workspace


def store_clean_years(raw: Table, workspace: Workspace) -> Table:
    """Clean the year partitions whose trips or station IDs have changed since the last run."""
    metadata = workspace.table("cleaned/trips").version.notes
    metadata = metadata if metadata.get("raw_version") else {}
    old_parts = metadata.get("raw_parts", {})
    new_parts = raw.version.parts
    years = {
        int(year)
        for year in old_parts | new_parts
        if old_parts.get(year) != new_parts.get(year)
    }

    summary = _summarise_trips_by_year(raw.read(years))
    if old_parts:
        unchanged = (
            workspace.table(metadata["summary"])
            .read()
            .filter(~F.col("year").isin(*years))
        )
        summary = union_all([summary, unchanged])
    summary = checkpoint(summary)
    station_ids = assign_station_ids(summary.filter("name IS NOT NULL"))
    renumbered = summary.withColumnRenamed("number", "old_number").join(
        station_ids, "name", "left"
    )
    years |= set(
        renumbered.filter("old_number != number").agg(F.collect_set("year")).first()[0]
    )
    null_id_year = (
        summary.filter("name IS NULL").agg(F.min_by("year", "position")).first()[0]
    )
    if null_id_year != metadata.get("anonymous_year"):
        years |= {null_id_year, metadata.get("anonymous_year")} - {None}

    # The summary takes effect only once the cleaned table references it, so a crash between the
    # two writes is safe.
    summary_name = f"cleaned/trip_summaries/{generate_unique_name('summary')}"
    workspace.table(summary_name).write(renumbered.drop("old_number"))
    trips = raw.read(years).selectExpr("*", f"{PARTITION_YEAR_EXPR} AS start_year")
    eligible = trips.filter(
        F.col("ride_id").isNotNull() | (F.col("start_year") == null_id_year)
    )
    return write_cleaned_dataset(
        "trips",
        clean_trips(eligible, DELIVERY_ORDER, station_ids, unique_ids=True),
        count_trips(trips),
        workspace,
        split_by="start_year",
        replacing=years if old_parts else None,
        raw_version=raw.version.number,
        raw_parts=new_parts,
        summary=summary_name,
        anonymous_year=null_id_year,
    )


def _summarise_trips_by_year(trips: DataFrame) -> DataFrame:
    """Return the first occurrence of each station name per year.

    A row with a null name marks the year's first complete trip that has no ride ID.
    """
    year = F.expr(f"{PARTITION_YEAR_EXPR} AS year")
    null_id_trips = drop_incomplete_rows(
        trips.filter("ride_id IS NULL"), REQUIRED_RIDE_COLUMNS
    )
    null_id_trips = null_id_trips.select(
        year, F.struct(*DELIVERY_ORDER).alias("position")
    )
    occurrences = union_all(
        [get_station_name_occurrences(trips, DELIVERY_ORDER, year), null_id_trips]
    )
    return get_first_occurrences(occurrences, "year").withColumn(
        "number", F.lit(None).cast("long")
    )
