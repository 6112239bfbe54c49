"""Test helpers for writing input tables and comparing output with reference results."""

import io
import math
import os
import zipfile
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, time
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from dockpulse.operators import joins, ordering
from dockpulse.sources.tables import SCHEMAS
from dockpulse.sql import build_sql

DST_TIMEZONE_CONF = {"spark.sql.session.timeZone": "America/New_York"}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def write_table(data_dir, name, rows):
    """Append a file to an input table, giving it the latest mtime. Omitted columns are null."""
    fields = (field.split() for field in SCHEMAS[name].split(","))
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(os.listdir(table_dir))
    path = table_dir / f"part-{file_index}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    os.utime(path, (path.stat().st_atime, path.stat().st_mtime + file_index))


def read_table_rows(data_dir, name):
    """Read an input table as a list of dicts, converting NaN to None."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [
        {key: None if _is_nan(value) else value for key, value in row.items()}
        for row in rows
    ]


def get_distinct_predictions(data_dir):
    by_id = {
        row["prediction_id"]: row for row in read_table_rows(data_dir, "prediction_log")
    }
    return list(by_id.values())


def run_duckdb_query(data_dir, name):
    """Run a job's reference query in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return conn.sql(build_sql(name)).to_arrow_table()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected = list(columns) or df.columns
    return sorted(
        (tuple(row[name] for name in selected) for row in collect_dicts(df)),
        key=_nulls_first_key,
    )


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[name] for name in columns)
        groups[key if len(key) > 1 else key[0]].append(row)
    return groups


def assert_same_rows(actual_rows, expected_rows):
    """Assert that two lists of dicts are equal, ignoring order and float rounding error."""
    assert len(actual_rows) == len(expected_rows)
    for actual, expected in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        if actual != expected:
            assert actual.keys() == expected.keys()
            mismatches = {
                key: (actual[key], expected[key])
                for key in actual
                if _values_differ(actual[key], expected[key])
            }
            assert not mismatches, f"{mismatches} in {actual}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_zip(**members):
    """Build an in-memory ZIP, replacing '_' with '.' in member names and encoding text as UTF-8."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name.replace("_", "."), content)
    return buffer.getvalue()


def make_ride_archive(name, published_on, *rides):
    """Build a ``trip_archives`` row of complete ride records from (ride id, year) pairs."""
    header = "ride_id,started_at,start_station_name,end_station_name,end_lat,end_lng\n"
    records = "".join(
        f"{ride_id},{year}-05-01 08:00:00,A,B,1,2\n" for ride_id, year in rides
    )
    return {
        "archive_name": name,
        "published_at": datetime.combine(published_on, time()),
        "content": make_zip(rides_csv=header + records),
    }


def great_circle_distance(a, b, radius):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    half_chord = math.sqrt(
        sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    )
    return 2 * radius * math.asin(min(half_chord, 1))


@contextmanager
def spark_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def paths_for_huge_tables(spark):
    """Force large-table code paths on small data: no broadcasts, and groups split across tasks."""
    with (
        mock.patch.object(joins, "BROADCAST_BYTES", -1),
        mock.patch.object(ordering, "GROUP_ROWS_PER_TASK", 10),
        spark_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ),
    ):
        yield


@contextmanager
def started_ahead(request, run):
    """Submit ``run(name)`` for each selected test using the fixture and yield the futures by name.

    Small jobs spend most of their time waiting, so they are run concurrently.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run, name) for name in names}
        pool.shutdown(cancel_futures=True)


def _is_nan(value):
    return isinstance(value, float) and math.isnan(value)


def _nulls_first_key(values):
    return [(value is not None, value) for value in values]


def _sort_key(row):
    fields = sorted(row.items())
    exact_fields = [
        (key, value) for key, value in fields if not isinstance(value, float | None)
    ]
    return repr(exact_fields), [
        round(value, 6) for _, value in fields if isinstance(value, float)
    ]


def _values_differ(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return not math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual != expected
