"""Column profiling statistics for any DataFrame."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.numeric import is_constant, percent, snap_to_zero
from dockpulse.operators.columns import union_all
from dockpulse.operators.ordering import top_k_per_group
from dockpulse.sources.tables import create_literal_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count and exact distinct count of every column in a single scan.

    Values are unpivoted into one column per data type, which keeps the shuffle key narrow and
    avoids casting numbers and timestamps to strings.
    """
    dtypes = list(dict.fromkeys(dtype for _, dtype in df.dtypes))
    value_columns = [f"slot_{index}" for index in range(len(dtypes))]
    stack_args = ", ".join(
        ", ".join(
            [
                str(index),
                *(f"`{name}`" if dtype == column_dtype else "NULL" for dtype in dtypes),
            ]
        )
        for index, (name, column_dtype) in enumerate(df.dtypes)
    )
    is_null = F.expr(" AND ".join(f"{column} IS NULL" for column in value_columns))
    column_stats = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (position, {', '.join(value_columns)})"
        )
        .groupBy("position", *value_columns)
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("rows"),
            F.sum(F.when(is_null, F.col("count"))).alias("missing"),
            F.count_if(~is_null).alias("distinct_values"),
        )
    )
    column_names = create_literal_df(
        df.sparkSession, enumerate(df.columns), "position INT, name STRING"
    )
    return column_names.join(column_stats, "position", "left").select(
        F.col("name").alias("column_name"),
        F.zeroifnull("missing").alias("missing"),
        percent(F.zeroifnull("missing"), "rows").alias("missing_pct"),
        F.zeroifnull("distinct_values").alias("distinct_values"),
    )


def get_most_frequent_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the top ``k`` non-null values by ``frequency``, breaking ties by ascending value."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("column_value"))
        .agg(F.count("*").alias("frequency"))
        .orderBy(F.desc("frequency"), "column_value")
        .limit(k)
    )


def get_top_values_by_column(
    df: DataFrame, columns: Sequence[str], k: int
) -> DataFrame:
    """Return each column's ``k`` most frequent values, with their rank in ``place``.

    All columns must have the same data type.
    """
    counts = union_all(
        get_most_frequent_values(df, c, k).withColumn("column_name", F.lit(c))
        for c in columns
    )
    ranked = top_k_per_group(
        counts, ["column_name"], [F.desc("frequency"), "column_value"], k, "place"
    )
    return ranked.select("column_name", "place", "column_value", "frequency")


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over the rows where both values are non-null.

    A pair is omitted if either column is constant on those rows.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{index}, double(`{a}`), double(`{b}`)" for index, (a, b) in enumerate(pairs)
    )
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    pair_stats = (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (couple, a, b)")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("couple")
        .agg(
            F.count("*").alias("n"),
            pearson.alias("pearson"),
            (is_constant("a") | is_constant("b")).alias("undefined"),
        )
        .filter("NOT undefined")
    )
    symmetric_pairs = [
        (index, *names)
        for index, (a, b) in enumerate(pairs)
        for names in {(a, b), (b, a)}
    ]
    labels = create_literal_df(
        df.sparkSession, symmetric_pairs, "couple INT, column_a STRING, column_b STRING"
    )
    correlation = F.when(F.expr("column_a = column_b"), 1.0).otherwise(
        snap_to_zero("pearson")
    )
    return pair_stats.join(labels, "couple").select(
        "column_a", "column_b", "n", correlation.alias("correlation")
    )
