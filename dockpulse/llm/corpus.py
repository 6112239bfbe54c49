"""Corpus table readers, and the ID and null-text handling shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.joins import broadcast_if_fits, total_bytes
from dockpulse.operators.lineage import checkpoint_with_metrics
from dockpulse.sources.storage import get_checkpoint_dir, generate_unique_name


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``documents``, ``labels``, ``pages``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory shared by all executors."""
    return f"{get_checkpoint_dir(spark)}/{generate_unique_name(prefix)}"


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def checkpoint_with_broadcast_hint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its measured size is small enough."""
    df, metrics = checkpoint_with_metrics(df, size=total_bytes(df))
    return broadcast_if_fits(df, metrics["size"])


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per ``key``, shuffling only the IDs and the rows with duplicate IDs.

    Rows with a null ID are dropped. For each ID, the row with the greatest ``content_col`` is kept,
    so a null value never replaces a non-null one.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().filter("count > 1").select(key)
    duplicate_ids, metrics = checkpoint_with_metrics(
        duplicate_ids, size=total_bytes(duplicate_ids)
    )
    if not metrics["size"]:
        return df
    duplicate_ids = broadcast_if_fits(duplicate_ids, metrics["size"])
    row = F.struct("*")
    deduplicated = (
        df.join(duplicate_ids, key, "left_semi")
        .groupBy(key)
        .agg(F.max_by(row, F.struct(content_col, F.to_json(row))).alias("row"))
        .select("row.*")
    )
    return deduplicated.unionByName(df.join(duplicate_ids, key, "left_anti"))


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with unique IDs and no nulls; see ``deduplicate_by_id``."""
    return deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), text_or_empty()))
