"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in the memory of one task. This module
uses two passes instead: the first builds a histogram to find the few bins containing the target
ranks, and the second ranks the distinct values in those bins. Both passes shuffle counts, not rows.

Missing values must be null, not NaN. The input is read more than once.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.operators.columns import alias_columns, union_all
from dockpulse.operators.joins import join_null_safe, skew_safe_join, total_bytes
from dockpulse.operators.lineage import checkpoint, checkpoint_with_metrics
from dockpulse.operators.ordering import fits_single_task, add_running_totals

BINS_PER_DOUBLING = 1024

# Logarithmic bins need no extra pass to find the value range and are robust to outliers. The offset
# keeps the logarithm of the smallest double positive, so the bin index is monotonic in the value.
_BIN_EXPR = f"coalesce(floor(signum(value) * (log2(abs(value)) + 1100) * {BINS_PER_DOUBLING}), 0) AS bin"


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``column_name`` with non-null values, with a column per level."""
    group_keys = [*by, "position"]
    stack_args = ", ".join(
        f"{position}, double(`{name}`)" for position, name in enumerate(columns)
    )
    values = (
        df.selectExpr(*by, f"stack({len(columns)}, {stack_args}) AS (position, value)")
        .filter("value IS NOT NULL")
        .selectExpr("*", _BIN_EXPR)
    )
    bins = _find_quantile_bins(values, group_keys, levels)
    bins, metrics = checkpoint_with_metrics(
        bins,
        largest_mixed=F.expr("max(if(low < high, size, 0))"),
        size=total_bytes(bins),
    )

    # Each run represents ``size`` occurrences of the value ``low``, preceded by ``before`` smaller
    # values in a group of ``n``. Bins with several distinct values are split into one run per value.
    value_runs = [bins.filter("low = high")]
    if metrics["largest_mixed"]:
        bin_keys = [*group_keys, "bin"]
        counts = (
            skew_safe_join(
                values, bins.filter("low < high"), bin_keys, "inner", metrics["size"]
            )
            .groupBy(*bin_keys, "n", "before", F.col("value").alias("low"))
            .agg(F.count("*").alias("size"))
        )
        ranked = add_running_totals(
            counts,
            bin_keys,
            ["low"],
            {"so_far": F.col("size")},
            metrics["largest_mixed"],
        )
        value_runs.append(ranked.withColumn("before", F.expr("before + so_far - size")))
    return (
        union_all(value_runs)
        .groupBy(*by, F.get(F.lit(list(columns)), "position").alias("column_name"))
        .agg(
            *(
                _interpolate_quantile(level).alias(name)
                for name, level in levels.items()
            )
        )
    )


def collect_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Mapping[str, float]
) -> dict[str, dict[str, float | None]]:
    """Collect ungrouped quantiles, keyed by column and level. Columns without values yield None."""
    rows_by_column = {
        row.column_name: row for row in compute_quantiles(df, columns, levels).collect()
    }
    return {
        name: {
            level: rows_by_column.get(name, {level: None})[level] for level in levels
        }
        for name in columns
    }


def describe(
    df: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute n, mean, std, population_std, minimum, maximum and quantiles per group and column."""
    summary_exprs = ", ".join(
        f"""named_struct(
            'column_name', '{name}', 'n', count(`{name}`), 'mean', avg(`{name}`),
            'std', stddev_samp(`{name}`), 'population_std', stddev_pop(`{name}`),
            'minimum', double(min(`{name}`)), 'maximum', double(max(`{name}`)))"""
        for name in columns
    )
    stats = (
        df.groupBy(*by)
        .agg(F.expr(f"array({summary_exprs}) AS all"))
        .select(*by, F.inline("all"))
    )
    return join_null_safe(
        stats, compute_quantiles(df, columns, levels, by), [*by, "column_name"], "left"
    )


def aggregate_with_medians(
    df: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, Column],
    medians: Mapping[str, str],
    max_group_size: int,
) -> DataFrame:
    """Compute ``aggregates`` and exact ``medians`` for each group.

    ``max_group_size`` is an upper bound on the rows per group. If that many rows fit in one task,
    a single aggregation is used; otherwise the medians are computed with the histogram method.
    """
    if fits_single_task(max_group_size):
        median_exprs = {
            name: _sort_based_median(source) for name, source in medians.items()
        }
        return df.groupBy(*by).agg(*alias_columns({**aggregates, **median_exprs}))

    df = checkpoint(df)
    median_exprs = {
        name: F.expr(f"max(middle) FILTER (WHERE column_name = '{source}')")
        for name, source in medians.items()
    }
    medians_df = compute_quantiles(df, list(medians.values()), {"middle": 0.5}, by)
    return join_null_safe(
        df.groupBy(*by).agg(*alias_columns(aggregates)),
        medians_df.groupBy(*by).agg(*alias_columns(median_exprs)),
        by,
        "left",
    )


def _sort_based_median(column: str) -> Column:
    """Build a median aggregate. With many groups this is several times faster than the built-in."""
    sorted_values = f"sort_array(collect_list(double(`{column}`)))"
    n = f"int(count(`{column}`))"
    lower, upper = (
        f"get({sorted_values}, int({rank} div 2))" for rank in (f"({n} - 1)", n)
    )
    return F.expr(f"{lower} + ({upper} - {lower}) / 2")


def _find_quantile_bins(
    values: DataFrame, group_keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return the histogram bins that contain the target ranks.

    The range of a double bounds the number of bins, and therefore the size of each window partition.
    """
    bin_window = Window.partitionBy(*group_keys).orderBy("bin")
    running_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_predicates = (
        _bin_contains_rank(rank)
        for level in levels.values()
        for rank in _position(level)[:2]
    )
    return (
        values.groupBy(*group_keys, "bin")
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns(
            {
                "n": F.sum("size").over(full_window),
                "before": F.sum("size").over(running_window) - F.col("size"),
            }
        )
        .filter(" OR ".join(rank_predicates))
    )


def _position(level: float) -> tuple[str, str, str]:
    """Return SQL for a quantile's lower rank, upper rank and the weight of the upper rank.

    Ranks use integer arithmetic to avoid floating-point error.
    """
    numerator, denominator = (
        Fraction(str(level)).limit_denominator(100_000).as_integer_ratio()
    )
    scaled_rank = f"(n - 1) * {numerator}"
    return (
        f"({scaled_rank}) div {denominator}",
        f"({scaled_rank} + {denominator - 1}) div {denominator}",
        f"({scaled_rank}) % {denominator} / {denominator}",
    )


def _bin_contains_rank(rank: str) -> str:
    return f"({rank} >= before AND {rank} < before + size)"


def _interpolate_quantile(level: float) -> Column:
    lower_rank, upper_rank, weight = _position(level)
    lower, upper = (
        f"max(if({_bin_contains_rank(rank)}, low, NULL))"
        for rank in (lower_rank, upper_rank)
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * max({weight})")
