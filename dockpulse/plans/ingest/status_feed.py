"""Ingestion of station readings from raw status feed documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.functions.parsing import parse_switch
from dockpulse.functions.times import from_epoch_seconds
from dockpulse.operators.lineage import checkpoint_with_metrics
from dockpulse.sources.feeds import parse_feed
from dockpulse.sources.tables import read_table
from dockpulse.sources.workspace import Workspace


def status_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten status documents into typed readings and record any malformed documents."""
    workspace = Workspace(spark, out_dir)
    is_malformed = F.col("body.data.stations").isNull()
    polls, metrics = checkpoint_with_metrics(
        parse_feed(read_table(spark, data_dir, "feed_documents"), "station_status"),
        documents=F.count("*"),
        unreadable=F.count_if(is_malformed),
    )
    if metrics["unreadable"]:
        malformed_polls = polls.filter(is_malformed).select(
            "document_id", "area_id", "fetched_at"
        )
        workspace.table("unreadable_status_documents", "json").write(malformed_polls)
    workspace.report("status_feed", metrics)
    return flatten_status_readings(polls)


def flatten_status_readings(polls: DataFrame) -> DataFrame:
    """Explode parsed polls into one row per entry, dropping entries without a station ID."""
    entries = polls.select(
        "*", F.posexplode("body.data.stations").alias("position", "entry")
    )
    return entries.filter("entry.station_id IS NOT NULL").select(
        "document_id",
        (F.col("position") + 1).alias("entry_no"),
        "area_id",
        from_epoch_seconds(F.col("body.last_updated")).alias("last_updated"),
        "entry.station_id",
        "entry.num_bikes_available",
        "entry.num_docks_available",
        parse_switch(F.col("entry.is_renting")).alias("is_renting"),
        parse_switch(F.col("entry.is_returning")).alias("is_returning"),
    )
