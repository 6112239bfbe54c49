"""Exactly-once streaming writes to versioned tables.

Spark may replay the last micro-batch after a restart. Each batch id is committed atomically with
its rows, so batches that were already committed are detected and skipped.

None of the streams uses a watermark because rides can arrive weeks late and must still be counted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.operators.lineage import checkpoint_with_metrics
from dockpulse.sources.workspace import Table


def run_available_now(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Run ``process_batch`` on all available data, resuming from the last checkpoint.

    ``process_batch`` writes to ``table``. Unless it is idempotent, it must record the batch id
    under the ``batch`` key of the commit metadata.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version.notes.get("batch", -1):
            process_batch(batch_df, batch_id)
        else:
            # Stateful operators only commit their state when their output is consumed.
            batch_df.write.format("noop").mode("append").save()

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_if_uncommitted)
        .option("checkpointLocation", (table.folder / "stream_checkpoint").path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_aggregates(
    table: Table,
    agg_df: DataFrame,
    key_columns: Sequence[str],
    merge_functions: Mapping[str, Callable[[str], Column]],
    partition_expr: Column,
    batch_id: int,
) -> None:
    """Merge a batch's partial aggregates into the table, rewriting only the affected partitions.

    The table itself holds the aggregation state, so months with no new or late rows add no cost.
    """
    agg_df, metrics = checkpoint_with_metrics(
        agg_df, parts=F.collect_set(partition_expr)
    )
    if table.exists():
        agg_df = (
            agg_df.unionByName(table.read(metrics["parts"]))
            .groupBy(*key_columns)
            .agg(*(merge(name).alias(name) for name, merge in merge_functions.items()))
        )
    output_df = agg_df.withColumn(table.split_by, partition_expr).hint(
        "rebalance", table.split_by
    )
    table.write(output_df, replacing=metrics["parts"], batch=batch_id)


def to_month_key(time_column: str) -> Column:
    """Convert a date or timestamp column to a YYYYMM integer."""
    return F.year(time_column) * 100 + F.month(time_column)
