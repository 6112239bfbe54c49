"""Arithmetic on timestamps without time zone (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` convert through the session time zone and give incorrect
results around daylight saving transitions. These helpers are independent of the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions.numeric import column


def moment(value: date | datetime | str | None) -> Column:
    """Build a timestamp literal that supports predicate pushdown."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def add_hours(time: Column | str, hours: Column | int) -> Column:
    """Add a whole number of hours to a timestamp."""
    return column(time) + F.make_dt_interval(F.lit(0), F.lit(hours))


def day_of(time: Column | str) -> Column:
    """Extract the date from a timestamp."""
    return column(time).cast("date")


def at_hour(day: Column | str, hour: Column) -> Column:
    """Build a timestamp from a date and an hour."""
    return add_hours(column(day).cast("timestamp_ntz"), hour)


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(day_of(time), F.hour(time))


def week_start(time: Column | str) -> Column:
    """Return the Tuesday on or before a timestamp, since reporting weeks end on Monday."""
    return F.next_day(F.date_sub(day_of(time), 7), "Tue")


def month_start(time: Column | str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(day_of(time), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (column(end) - column(start)).cast("decimal(18,6)").cast("double")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC timestamp, or null outside the years 1 to 9999."""
    in_range = seconds.between(-62_135_596_800, 253_402_300_799)
    return F.when(
        in_range, moment("1970-01-01") + F.expr("INTERVAL 1 SECOND") * seconds
    )
