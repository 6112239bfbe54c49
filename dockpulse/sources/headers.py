"""Mapping of ride file headers, which changed over the years, to canonical column names."""

import re
import unicodedata

# Header names from the legacy and current schemas, mapped to their canonical trip columns.
COLUMN_ALIASES = {
    "tripduration": "duration",
    "starttime": "start_time",
    "started_at": "start_time",
    "stoptime": "stop_time",
    "ended_at": "stop_time",
    "bikeid": "bike_id",
    "usertype": "user_type",
    "member_casual": "user_type",
    "start_lat": "start_station_latitude",
    "start_lng": "start_station_longitude",
    "end_lat": "end_station_latitude",
    "end_lng": "end_station_longitude",
}


def normalise_header(field: str) -> str:
    """Strip accents, other non-ASCII characters and extra whitespace from a header."""
    ascii_bytes = unicodedata.normalize("NFKD", field).encode("ascii", "ignore")
    return b" ".join(ascii_bytes.split()).decode()


def target_column(field: str) -> str | None:
    """Return the canonical column name for a header, or None if the column is unnamed."""
    header = normalise_header(field)
    if not header or header.startswith("Unnamed"):
        return None
    name = re.sub(r"[ _-]+", "_", header.lower())
    return COLUMN_ALIASES.get(name, name)
