"""Detect and remove rows with duplicate keys. Null keys are treated as equal.

Duplicates of a hot key are reduced map-side, before the shuffle, so no task receives more than one
row per key from each input partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from dockpulse.functions.numeric import percent
from dockpulse.operators.columns import columns_of_type, require_columns
from dockpulse.operators.ordering import top_k_per_group

KEEP_OPTIONS = ("first", "last", "none")

# Column name substrings that suggest a key column, in order of preference.
IDENTIFIER_HINTS = ("id", "key", "code")
TIME_HINTS = ("time", "date")
MAX_KEY_COLUMNS = 10

_FIXED_WIDTH = (IntegralType, DoubleType, BooleanType, DateType, TimestampNTZType)


def deduplicate(
    df: DataFrame, key: Sequence[str], order: Sequence[str], keep: str = "first"
) -> DataFrame:
    """Keep the entire 'first' or 'last' row per key, or with 'none' drop all duplicated keys.

    Rows with the same key that tie on ``order`` must be identical. A single order column must be
    non-null; with multiple order columns, nulls sort first.
    """
    if keep not in KEEP_OPTIONS:
        raise ValueError(f"keep must be one of {', '.join(KEEP_OPTIONS)}, not {keep!r}")
    require_columns(df, [*key, *order])
    value_cols = [name for name in df.columns if name not in key]
    if keep == "none":
        value_aggs = (F.any_value(name).alias(name) for name in value_cols)
        deduped_df = (
            df.groupBy(*key)
            .agg(F.count("*").alias("_copies"), *value_aggs)
            .filter("_copies = 1")
        )
    elif len(order) == 1 and _supports_hash_aggregation(df, key, value_cols):
        agg_fn = F.max_by if keep == "last" else F.min_by
        deduped_df = df.groupBy(*key).agg(
            *(agg_fn(name, order[0]).alias(name) for name in value_cols)
        )
    else:
        direction = F.desc if keep == "last" else F.asc
        deduped_df = top_k_per_group(
            df, key, [direction(name) for name in order], 1, "_delivery"
        )
    return deduped_df.select(*df.columns)


def assert_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows unchanged, with a lazy check that fails the job on a duplicate key.

    Directly after ``deduplicate`` the data is already partitioned by key, so this adds no shuffle.
    """
    message = f"repeated values left in {', '.join(key)}"
    counted_df = df.withColumn("_copies", F.count("*").over(Window.partitionBy(*key)))
    return counted_df.filter(
        F.assert_true(F.col("_copies") == 1, message).isNull()
    ).drop("_copies")


def duplicate_statistics(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a single-row summary of duplicate keys."""
    require_columns(df, key)
    group_size = F.when(F.col("_copies") > 1, F.col("_copies"))
    duplicate_rows = F.zeroifnull(F.sum(group_size))
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("_copies"))
        .agg(
            F.count(group_size).alias("duplicate_groups"),
            duplicate_rows.alias("duplicate_rows"),
            (duplicate_rows - F.count(group_size)).alias("extra_rows"),
            F.avg(group_size).alias("mean_group_size"),
            F.max(group_size).alias("max_group_size"),
            percent(duplicate_rows, F.sum("_copies")).alias("duplicate_pct"),
        )
    )


def suggest_key(df: DataFrame) -> list[str]:
    """Infer likely key columns from their names, scanning the data only if no name matches."""
    name_matches = [
        name
        for hints in (IDENTIFIER_HINTS, TIME_HINTS)
        for name in df.columns
        if any(hint in name.lower() for hint in hints)
    ]
    float_cols = columns_of_type(df, DoubleType, FloatType)
    key = (
        list(dict.fromkeys(name_matches))
        or _categorical_text_columns(df)
        or [name for name in df.columns if name not in float_cols]
        or df.columns[:1]
    )
    return key[:MAX_KEY_COLUMNS]


def _supports_hash_aggregation(
    df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> bool:
    """Check that all value columns are fixed-width and no key column is floating-point.

    Hash aggregation is faster than sorting, but Spark only uses it for fixed-width values. Spark
    also normalizes floating-point keys, so a later window over them would need another shuffle.
    """
    float_cols = columns_of_type(df, DoubleType, FloatType)
    return set(value_cols) <= set(columns_of_type(df, *_FIXED_WIDTH)) and set(
        key
    ).isdisjoint(float_cols)


def _categorical_text_columns(df: DataFrame) -> list[str]:
    string_cols = columns_of_type(df, StringType)
    if not string_cols:
        return []
    row_count, *distinct_counts = df.agg(
        F.count("*"), *map(F.count_distinct, string_cols)
    ).first()
    return [
        name
        for name, cardinality in zip(string_cols, distinct_counts)
        if 0.0001 * row_count < cardinality < 0.5 * row_count
    ]
