"""Helpers for building test input rows."""

import math
from datetime import datetime, timedelta

MONDAY = datetime(2025, 6, 2)
KM_PER_DEGREE, MILES_PER_DEGREE = (math.radians(radius) for radius in (6371, 3958.8))


def at(hours):
    return MONDAY + timedelta(hours=hours)


def table(columns, *rows, **constant):
    return [constant | dict(zip(columns.split(), row, strict=True)) for row in rows]


def add_row_ids(id_col, rows):
    return [{id_col: row_id} | row for row_id, row in enumerate(rows, 1)]


def trips(columns, *rows):
    """Build trip rows, defaulting to rides from A to B with coordinates and unique ride IDs."""
    defaults = {
        "start_station_name": "A",
        "end_station_name": "B",
        "start_station_id": "a",
    }
    for prefix in ("start", "end"):
        defaults |= {
            f"{prefix}_station_latitude": 0.0,
            f"{prefix}_station_longitude": 0.0,
        }
    numbered_rows = add_row_ids("row_no", table(columns, *rows, **defaults))
    return [{"ride_id": str(row["row_no"])} | row for row in numbered_rows]


def pickups(counts, interval_hours=1):
    """Build six-minute rides, with `counts[i]` of them starting at hour `i * interval_hours`."""
    hours = (
        interval_hours * step for step, count in enumerate(counts) for _ in range(count)
    )
    return trips(
        "start_time stop_time", *((at(hour), at(hour + 0.1)) for hour in hours)
    )


def make_predictions(columns, *rows):
    return add_row_ids(
        "prediction_id", table(columns, *rows, area_id=1, target_hour=MONDAY)
    )
