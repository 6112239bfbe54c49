"""Joins between a large fact table and a lookup table, where join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from dockpulse.operators.lineage import checkpoint_with_metrics
from dockpulse.session import get_shuffle_partitions

BROADCAST_BYTES = 64 * 2**20


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the in-memory size of ``df``, including variable-size data."""
    row_bytes = F.lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def broadcast_if_fits(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Use when the other side has no hot key."""
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join that treats null keys as equal, as ``groupBy`` does."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.expr(f"`{name}` <=> `{alias}`") for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def skew_safe_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Perform a null-safe join without sending all rows of a hot key to one task.

    ``lookup_df`` is broadcast if it is small enough. Otherwise both sides are shuffled, with the
    hot keys salted. Pass ``lookup_bytes`` to skip measuring the size if it is already known.
    """
    if lookup_bytes is None:
        lookup_df, metrics = checkpoint_with_metrics(
            lookup_df, size=total_bytes(lookup_df)
        )
        lookup_bytes = metrics["size"]
    if lookup_bytes <= BROADCAST_BYTES:
        return join_null_safe(fact_df, F.broadcast(lookup_df), on, how)
    return _salted_join(fact_df, lookup_df, on, how)


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_counts, metrics = checkpoint_with_metrics(
        fact_df.groupBy(*on).count(), rows=F.sum("count")
    )
    rows_per_partition = (metrics["rows"] or 0) // get_shuffle_partitions(
        fact_df.sparkSession
    ) + 1
    # There are always fewer hot keys than shuffle partitions, so they are safe to broadcast.
    hot_keys = key_counts.filter(F.col("count") > rows_per_partition).select(
        *on, F.ceil(2 * F.col("count") / rows_per_partition).alias("_ways")
    )
    num_salts = F.coalesce("_ways", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = join_null_safe(df, F.broadcast(hot_keys), on, "left")
        return with_salt_count.withColumn("_salt", salt).drop("_ways")

    # The salt depends only on the row's values, so a retried task partitions its rows identically.
    salted_facts = add_salt(fact_df, F.pmod(F.xxhash64(*fact_df.columns), num_salts))
    replicated_lookup = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_null_safe(salted_facts, replicated_lookup, [*on, "_salt"], how).drop(
        "_salt"
    )
