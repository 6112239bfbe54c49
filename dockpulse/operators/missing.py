"""Dropping, filling and counting missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.operators.columns import nan_to_null, require_columns
from dockpulse.operators.ordering import Order, forward_backward_fill
from dockpulse.operators.profiling import get_most_frequent_values
from dockpulse.operators.quantiles import collect_quantiles
from dockpulse.session import run_concurrently

_STATISTICS = {
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "std": F.stddev_samp,
    "var": F.var_samp,
    "sum": lambda name: F.coalesce(F.sum(name), F.lit(0)),
}
_FORWARD_FILL_ALIASES = ("forward_fill", "ffill")
_BACKWARD_FILL_ALIASES = ("backward_fill", "bfill")

STRATEGIES = (
    *_STATISTICS,
    "median",
    "mode",
    "zero",
    *_FORWARD_FILL_ALIASES,
    *_BACKWARD_FILL_ALIASES,
)


def drop_incomplete_rows(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any required column."""
    require_columns(df, required_columns)
    return nan_to_null(df).filter(is_complete(required_columns))


def is_complete(required_columns: Sequence[str]) -> Column:
    """Return a predicate that no required column is null, suitable for Parquet filter pushdown."""
    return F.expr(
        " AND ".join(["true", *(f"`{name}` IS NOT NULL" for name in required_columns)])
    )


def fill_missing(
    df: DataFrame, fill_plan: Mapping[str, str], order: Order = ()
) -> DataFrame:
    """Impute each column in ``fill_plan`` by its strategy (see ``STRATEGIES``, case-insensitive).

    Statistics are computed before any filling, so the order of the plan does not matter. Forward
    and backward fills require a row ``order``.
    """
    fill_plan = _validate_fill_plan(df, fill_plan, order)
    df = nan_to_null(df)

    def get_columns_for(*strategies: str) -> list[str]:
        return [name for name, strategy in fill_plan.items() if strategy in strategies]

    # Catalyst merges the simple aggregates among these scalar subqueries into a single scan.
    statistics = {
        name: df.agg(_STATISTICS[fill_plan[name]](name))
        for name in get_columns_for(*_STATISTICS)
    }
    statistics |= {
        name: get_most_frequent_values(df, name, 1).select("column_value")
        for name in get_columns_for("mode")
    }
    fill_values, medians = run_concurrently(
        df.sparkSession,
        lambda: _collect_as_literals(df.sparkSession, statistics),
        lambda: _compute_medians(df, get_columns_for("median")),
    )
    fill_values |= medians | {
        name: F.lit(0).cast(df.schema[name].dataType)
        for name in get_columns_for("zero")
    }

    filled = df.withColumns(
        {name: F.coalesce(name, value) for name, value in fill_values.items()}
    )
    if get_columns_for(*_FORWARD_FILL_ALIASES, *_BACKWARD_FILL_ALIASES):
        filled = forward_backward_fill(
            filled,
            order,
            get_columns_for(*_FORWARD_FILL_ALIASES),
            get_columns_for(*_BACKWARD_FILL_ALIASES),
        )
    return filled


def null_counts(df: DataFrame) -> Column:
    """Return an aggregate of the null count of each column, as an array in column order."""
    return F.array(*(F.expr(f"count(*) - count(`{name}`)") for name in df.columns))


def count_missing(df: DataFrame, fail: bool = False) -> tuple[int, dict[str, int]]:
    """Count rows and each column's missing values. With ``fail``, raise if any are missing."""
    row_count, missing_counts = (
        nan_to_null(df).agg(F.count("*"), null_counts(df)).first()
    )
    missing_by_column = dict(zip(df.columns, missing_counts))
    if fail and any(missing_counts):
        details = ", ".join(
            f"{name} ({count})" for name, count in missing_by_column.items() if count
        )
        raise ValueError(f"missing values left in {details}")
    return row_count, missing_by_column


def _compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    quantiles = collect_quantiles(df, columns, {"median": 0.5}) if columns else {}
    return {name: F.lit(values["median"]) for name, values in quantiles.items()}


def _collect_as_literals(
    spark: SparkSession, subqueries: Mapping[str, DataFrame]
) -> dict[str, Column]:
    """Evaluate scalar subqueries in one query and return the results as literals.

    Values are collected as strings so that timestamps are not converted to the local time zone.
    """
    if not subqueries:
        return {}
    strings_df = spark.range(1).select(
        *(subquery.scalar().cast("string") for subquery in subqueries.values())
    )
    return {
        name: F.lit(value).cast(subquery.schema[0].dataType)
        for (name, subquery), value in zip(subqueries.items(), strings_df.first())
    }


def _validate_fill_plan(
    df: DataFrame, fill_plan: Mapping[str, str], order: Order
) -> dict[str, str]:
    if not fill_plan:
        raise ValueError("the fill plan is empty")
    require_columns(df, fill_plan)
    normalized_plan = {name: strategy.lower() for name, strategy in fill_plan.items()}
    for name, strategy in normalized_plan.items():
        if strategy not in STRATEGIES:
            raise ValueError(f"unknown strategy {strategy!r} for {name}")
        if strategy in (*_FORWARD_FILL_ALIASES, *_BACKWARD_FILL_ALIASES) and not order:
            raise ValueError(f"{strategy} of {name} needs the order of the rows")
    return normalized_plan
