"""Calendar features for the demand models. Days of the week are numbered from Monday = 0."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions.numeric import column, flag

# Hours included in each time-of-day period.
MORNING_RUSH = (7, 8, 9)
EVENING_RUSH = (17, 18, 19)
MIDDAY = (11, 12, 13, 14)
EARLY_MORNING = (0, 1, 2, 3, 4, 5)
NIGHT = (22, 23, *EARLY_MORNING)
BUSINESS_HOURS = tuple(range(9, 18))

WEEKEND = (5, 6)


def membership_flag(value: Column | str, members: tuple[int, ...]) -> Column:
    """Return 1 if the hour or weekday is in ``members``, otherwise 0."""
    return flag(column(value).isin(*members))


def day_type(time: Column | str) -> Column:
    """Classify a timestamp as 'weekend' or 'weekday'."""
    return F.when(F.weekday(time).isin(*WEEKEND), "weekend").otherwise("weekday")


def encode_cyclic(
    prefix: str, position: Column | str, period: int
) -> dict[str, Column]:
    """Encode a cyclic integer feature as sine and cosine, so hour 23 is adjacent to hour 0.

    The feature has few distinct values, so a lookup table avoids computing them for every row.
    """
    columns = {}
    for func in (math.sin, math.cos):
        values = (
            round(func(2 * math.pi * step / period), 9) + 0.0
            for step in range(period + 1)
        )
        lookup = F.expr(f"array({', '.join(f'{value!r}D' for value in values)})")
        columns[f"{prefix}_{func.__name__}"] = F.get(lookup, column(position))
    return columns


def period_flags() -> dict[str, Column]:
    """Build time-of-day and weekend flags from the ``hour`` and ``day_of_week`` columns."""
    return {
        "is_morning_rush": membership_flag("hour", MORNING_RUSH),
        "is_evening_rush": membership_flag("hour", EVENING_RUSH),
        "is_night": membership_flag("hour", NIGHT),
        "is_midday": membership_flag("hour", MIDDAY),
        "is_weekend": membership_flag("day_of_week", WEEKEND),
    }
