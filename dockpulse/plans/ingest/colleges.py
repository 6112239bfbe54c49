"""Incremental ingestion of the colleges table from a map service's JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.columns import union_all
from dockpulse.operators.duplicates import deduplicate
from dockpulse.operators.lineage import checkpoint_with_metrics
from dockpulse.sources.feeds import parse_feed
from dockpulse.sources.tables import read_table
from dockpulse.sources.workspace import Table, Workspace

# Provenance columns. They are null for rows from the initial list, so those rows sort first.
RECORD_ORDER = ("fetched_at", "document_id", "entry_no")


def college_feed_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert fetched documents into the colleges table, keeping the latest record per college."""
    table = upsert_colleges(
        read_table(spark, data_dir, "feed_documents"),
        read_table(spark, data_dir, "colleges"),
        Workspace(spark, out_dir),
    )
    return table.read().drop("fetched_at", "entry_no")


def parse_college_records(documents: DataFrame) -> DataFrame:
    """Return one row per college with a non-null ``objectid`` in each parseable document."""
    records = (
        parse_feed(documents, "colleges")
        .select("*", F.posexplode("body.features").alias("entry_no", "feature"))
        .select("feature.attributes.*", *RECORD_ORDER)
    )
    return records.toDF(*map(str.lower, records.columns)).filter("objectid IS NOT NULL")


def upsert_colleges(
    documents: DataFrame, initial_colleges: DataFrame, workspace: Workspace
) -> Table:
    """Upsert the documents into the colleges table, skipping the rewrite if no record is new."""
    table = workspace.table("raw/colleges", "csv")
    existing = table.read() if table.exists() else initial_colleges
    candidates = union_all(
        [
            existing.withColumn("is_stored", F.lit(True)),
            parse_college_records(documents).withColumn("is_stored", F.lit(False)),
        ]
    )
    merged, metrics = checkpoint_with_metrics(
        deduplicate(
            candidates, ["objectid"], [*RECORD_ORDER, "is_stored"], keep="last"
        ),
        news=F.expr("count_if(NOT is_stored)"),
    )
    if metrics["news"] or not table.exists():
        table.write(merged.drop("is_stored"))
    return table
