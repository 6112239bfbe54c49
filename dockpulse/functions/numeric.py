"""Numeric column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-9


def column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def holds(flag_col: str) -> Column:
    """Check whether a 0/1 flag column equals 1, treating null as false."""
    return F.col(flag_col).eqNullSafe(1)


def snap_to_zero(value: Column | str) -> Column:
    """Set values within ``ZERO_TOLERANCE`` of zero to 0 to remove floating-point noise."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(column(value))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(100.0 * column(part), total)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range [``low``, ``high``]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def is_constant(value: Column | str) -> Column:
    """Aggregate: check whether all values are equal. Variance is too imprecise for this check."""
    return F.min(value) == F.max(value)


def population_std(value: Column | str) -> Column:
    """Aggregate: return the population standard deviation, exactly 0 for constant values."""
    return F.when(is_constant(value), 0.0).otherwise(F.stddev_pop(value))
