"""Helpers for validating DataFrame schemas and reshaping columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns missing from the DataFrame."""
    missing_cols = [name for name in dict.fromkeys(columns) if name not in df.columns]
    if missing_cols:
        raise ValueError(f"missing columns: {', '.join(missing_cols)}")


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns.

    The expression is a multiplication so that Spark can infer that a not-null filter on the result
    also applies to the source column.
    """
    float_cols = columns_of_type(df, DoubleType, FloatType)
    replacements = {
        name: F.expr(f"`{name}` * if(isnan(`{name}`), NULL, 1D)") for name in float_cols
    }
    return df.withColumns(replacements)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that have no non-null values."""
    non_null_counts = df.agg(
        *(F.count(name).alias(name) for name in df.columns)
    ).first()
    return df.drop(*(name for name in df.columns if not non_null_counts[name]))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    label: str = "column_name",
) -> DataFrame:
    """Unpivot columns into (``label``, value) rows, so that one shuffle covers all columns."""
    numeric_df = df.selectExpr(
        *keep, *(f"double(`{name}`) AS `{name}`" for name in columns)
    )
    return numeric_df.unpivot(list(keep), list(columns), label, "value")
