"""Operators that depend on row order, without sorting a whole table or group in one task.

Rows are range-partitioned by the sort key. Each partition is processed independently, and a summary
with one row per partition carries state across partition boundaries. ``order`` must not have ties.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.operators.columns import alias_columns
from dockpulse.operators.joins import join_null_safe
from dockpulse.operators.lineage import checkpoint, checkpoint_with_metrics

# Maximum number of rows from a single group that one task has to hold.
GROUP_ROWS_PER_TASK = 100_000

type Order = Sequence[Column | str]


def fits_single_task(max_group_size: int | None) -> bool:
    """Return whether the maximum group size is known and small enough for a single task."""
    return max_group_size is not None and max_group_size <= GROUP_ROWS_PER_TASK


def get_max_group_size(df: DataFrame, *by: Column | str) -> int:
    """Return the number of rows in the largest group."""
    return df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


def add_global_row_number(
    df: DataFrame, order: Order, name: str
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number column and return the result with its row count."""
    partitioned, row_count, num_partitions = _assign_range_partitions(df, order)
    if num_partitions == 1:
        offset = F.lit(1)
    else:
        stats = (
            partitioned.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
        )
        stats_by_partition = {
            index: (first_id, size) for index, first_id, size in stats
        }
        first_ids, sizes = zip(
            *(stats_by_partition.get(index, (0, 0)) for index in range(num_partitions))
        )
        offsets = (
            start - first_id
            for start, first_id in zip(accumulate(sizes, initial=1), first_ids)
        )
        offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return (
        partitioned.withColumn(name, F.col("_place") + offset).drop("_range", "_place"),
        row_count,
    )


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    totals: Mapping[str, Column],
    max_group_size: int | None = None,
) -> DataFrame:
    """Add per-group cumulative sums that include the current row, for groups of any size.

    Uses a plain window if ``max_group_size`` is given and small enough for a single task.
    """
    if fits_single_task(max_group_size):
        running_window = (
            Window.partitionBy(*by)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in totals.items()}
        )

    partitioned, _, num_partitions = _assign_range_partitions(df, [*by, *order])
    running_window = Window.partitionBy("_range", *by).orderBy("_place")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    result = _repartition_by_range_id(partitioned, num_partitions).withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )
    if num_partitions > 1:
        preceding_window = Window.partitionBy(*by).orderBy("_range")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        offset_exprs = {
            f"_carried_{name}": F.sum(F.sum(value)).over(preceding_window)
            for name, value in totals.items()
        }
        # Only a partition's first group can start in an earlier partition, so this has at most
        # one row per partition.
        offsets = (
            partitioned.groupBy("_range", *by)
            .agg(
                *alias_columns(offset_exprs),
                F.count("_range").over(preceding_window).alias("_earlier_ranges"),
            )
            .filter("_earlier_ranges > 0")
        )
        result = join_null_safe(
            result, F.broadcast(offsets), ["_range", *by], "left"
        ).withColumns(
            {name: F.col(name) + F.zeroifnull(f"_carried_{name}") for name in totals}
        )
    return result.select(*df.columns, *totals)


def add_group_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    name: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    return add_running_totals(df, by, order, {name: F.lit(1)}, max_group_size)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int, name: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Up to the window group limit threshold, Spark applies the limit before the shuffle, so a large
    group sends only ``k`` rows per input partition. Above it, ranking uses range partitioning.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked = add_group_row_number(df, by, order, name)
    return ranked.filter(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def forward_backward_fill(
    df: DataFrame,
    order: Order,
    forward: Sequence[str] = (),
    backward: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls with the previous (``forward``) or next (``backward``) non-null value."""
    partitioned, _, num_partitions = _assign_range_partitions(df, order)
    fill_exprs = {}
    for columns, direction in ((forward, F.asc), (backward, F.desc)):
        # Use an expanding frame in both directions; Spark rescans a shrinking frame for each row.
        window = Window.partitionBy("_range").orderBy(direction("_place"))
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        fill_exprs |= {
            name: F.last(name, ignorenulls=True).over(window) for name in columns
        }
    result = _repartition_by_range_id(partitioned, num_partitions).withColumns(
        fill_exprs
    )
    if num_partitions > 1:
        boundary_values = _get_boundary_fill_values(partitioned, forward, backward)
        result = result.join(F.broadcast(boundary_values), "_range").withColumns(
            {name: F.coalesce(name, f"_carried_{name}") for name in fill_exprs}
        )
    return result.select(*df.columns)


def fold_in_order(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    initial: Column,
    merge: Callable[[Column, Column], Column],
    name: str,
) -> DataFrame:
    """Fold each group with ``merge(state, item)``, where an item is a struct of the order columns.

    Returns each group's final state. Groups too large for one task are folded in sequential
    chunks, with each iteration processing the next chunk of every group.
    """
    chunks, metrics = checkpoint_with_metrics(
        add_group_row_number(df.select(*by, *order), by, order, "_rank")
        .groupBy(*by, F.expr(f"(_rank - 1) div {GROUP_ROWS_PER_TASK}").alias("_chunk"))
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_items")),
        last=F.max("_chunk"),
    )
    states = chunks.filter("_chunk = 0").select(
        *by, F.aggregate("_items", initial, merge).alias(name)
    )
    for index in range(1, (metrics["last"] or 0) + 1):
        next_state = F.when(F.col("_items").isNull(), F.col(name)).otherwise(
            F.aggregate("_items", name, merge)
        )
        joined = join_null_safe(
            states, chunks.filter(F.col("_chunk") == index), by, "left"
        )
        states = checkpoint(joined.select(*by, next_state.alias(name)))
    return states


def _assign_range_partitions(df: DataFrame, order: Order) -> tuple[DataFrame, int, int]:
    """Range-partition and sort ``df``, returning it with its row count and partition count.

    Adds a partition ID (``_range``) and a monotonically increasing row ID (``_place``). Spark
    resamples range boundaries on every execution of a plan, so the checkpoint keeps them stable.
    """
    partitioned, metrics = checkpoint_with_metrics(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        ),
        rows=F.count("*"),
        last=F.max("_range"),
    )
    return partitioned, metrics["rows"], (metrics["last"] or 0) + 1


def _get_boundary_fill_values(
    partitioned: DataFrame, forward: Sequence[str], backward: Sequence[str]
) -> DataFrame:
    """Return each partition's nearest non-null values from preceding or following partitions."""
    agg_funcs = dict.fromkeys(forward, F.max_by) | dict.fromkeys(backward, F.min_by)
    boundary_exprs = {
        name: agg_func(name, F.when(F.col(name).isNotNull(), F.col("_place")))
        for name, agg_func in agg_funcs.items()
    }
    boundary_values = (
        partitioned.groupBy("_range")
        .agg(*alias_columns(boundary_exprs))
        .toArrow()
        .sort_by("_range")
    )
    positions = pa.array([None, *range(len(boundary_values)), None])
    fill_values = {"_range": boundary_values["_range"]}
    for name in forward:
        fill_values[f"_carried_{name}"] = pc.fill_null_forward(
            boundary_values[name]
        ).take(positions[:-2])
    for name in backward:
        fill_values[f"_carried_{name}"] = pc.fill_null_backward(
            boundary_values[name]
        ).take(positions[2:])
    return partitioned.sparkSession.createDataFrame(pa.table(fill_values))


def _repartition_by_range_id(partitioned: DataFrame, num_partitions: int) -> DataFrame:
    """Put each range in its own partition. A window's hash shuffle would put several in one."""
    return partitioned.repartitionById(num_partitions, "_range")
