"""Tests for decoding ride archives. All archives, including the corrupt ones, are synthetic."""

from datetime import datetime

import pytest

from dockpulse.plans.ingest.archives import (
    archive_layout_report,
    ingest_archive_folder,
    write_year_partitions,
)
from dockpulse.sources.archives import (
    BATCH_RECORDS,
    decode_archives,
    read_archive_folder,
)
from dockpulse.sources.headers import target_column
from tests.helpers import get_physical_plan, collect_dicts, collect_tuples, make_zip

CURRENT_FORMAT_CSV = (
    "\N{BYTE ORDER MARK}"
    "Ride-ID,started_at,start_station_name,start_lat,Start Station Latitude,,fee\r\n"
    'r1,2024-05-01 08:00:00.5," Café, ""old""\nhall",,42.5,x,\r\n'
    "\r\n"
    "r2,yesterday,,oops,42.5,,\r\n"
)
LEGACY_FORMAT_CSV = (
    "tripduration,usertype,Unnamed: 2,Bírth  Year\n60,Abonné,1,NaN\n".encode("latin-1")
)
ARCHIVES = {
    "rides_2024.zip": make_zip(
        b_csv=CURRENT_FORMAT_CSV, readme_txt="not,rides\n1,2", a_CSV=LEGACY_FORMAT_CSV
    ),
    "undated.zip": make_zip(a_csv="bikeid\n007\n"),
    "headers_only_2025.zip": make_zip(a_csv="ride_id\n", b_csv=""),
    "cut_off_2025.zip": make_zip(a_csv=CURRENT_FORMAT_CSV)[:-30],
    "web_page_2025.zip": b"<html>404</html>",
}


@pytest.mark.parametrize(
    ("header", "target"),
    [
        (" Member - Casual ", "user_type"),
        ("start\N{NO-BREAK SPACE}station\tid", "start_station_id"),
        ("Postal Códe", "postal_code"),
        ("Unnamed: 3", None),
        ("駅", None),
    ],
)
def test_headers_map_to_canonical_columns(header, target):
    assert target_column(header) == target


def test_ingest_archive_folder(spark, tmp_path, workspace, out_dir):
    for name, content in ARCHIVES.items():
        (tmp_path / name).write_bytes(content)
    assert "Exchange" not in get_physical_plan(
        decode_archives(read_archive_folder(spark, str(tmp_path)))
    )
    trips = ingest_archive_folder(spark, str(tmp_path), out_dir)

    non_null_fields = {
        (row.pop("archive_name"), row.pop("record_no")): {
            k: v for k, v in row.items() if v is not None
        }
        for row in collect_dicts(trips)
    }
    assert non_null_fields == {
        ("rides_2024.zip", 1): {
            "year": 2024,
            "ride_id": "r1",
            "start_time": datetime(2024, 5, 1, 8, 0, 0, 500_000),
            "start_station_name": ' Café, "old"\nhall',
            "start_station_latitude": 42.5,
        },
        ("rides_2024.zip", 2): {"year": 2024, "ride_id": "r2"},
        ("rides_2024.zip", 3): {"year": 2024, "duration": 60, "user_type": "Abonné"},
        ("undated.zip", 1): {"bike_id": "007"},
    }
    archived_trips = workspace.table("archived_trips")
    assert [archived_trips.read([year]).count() for year in (0, 2024, 2025)] == [
        1,
        3,
        0,
    ]
    assert archived_trips.version.number == 1
    read_log = dict(workspace.table("read_log", "csv").read().collect())
    assert [read_log[name] for name in ARCHIVES] == [True, True, True, False, False]


def test_record_numbers_are_consecutive_across_batches(spark, tmp_path, out_dir):
    count = 2 * BATCH_RECORDS + 5
    text = "\n".join(["ride_id", *map(str, range(1, count + 1))])
    (tmp_path / "2025.zip").write_bytes(make_zip(a_csv=text))
    trips = ingest_archive_folder(spark, str(tmp_path), out_dir)
    assert trips.filter("record_no = bigint(ride_id)").count() == count


def test_malformed_rows_at_end_of_file_cause_no_data_loss(spark, tmp_path, out_dir):
    valid_lines = (f"{n},{'x' * 1000}" for n in range(1, 5001))
    text = "\n".join(["ride_id,usertype", *valid_lines, "  ", "5001", "5002,y,surplus"])
    (tmp_path / "2025.zip").write_bytes(make_zip(a_csv=text))
    trips = ingest_archive_folder(spark, str(tmp_path), out_dir)
    assert collect_tuples(trips, "record_no", "ride_id") == [
        (n, str(n)) for n in range(1, 5003)
    ]


def test_failed_partition_write_does_not_block_other_years(spark, workspace):
    records = spark.range(2023, 2026).selectExpr(
        "id AS year", "if(id = 2024, raise_error('bad'), id) AS n"
    )
    table = workspace.table("trips", split_by="year")
    writes = write_year_partitions(
        lambda years: records[records.year.isin(years)], [2023, 2024, 2025], table
    )
    assert list(writes) == [([2023], True), ([2024], False), ([2025], True)]
    assert collect_tuples(table.read()) == [(2023,), (2025,)]


def test_layout_report(spark, make_data):
    archives = [
        {"archive_name": name, "content": content} for name, content in ARCHIVES.items()
    ]
    report = collect_tuples(
        archive_layout_report(spark, make_data(trip_archives=archives))
    )
    assert {row[0] for row in report} == set(list(ARCHIVES)[:3])
    assert [row[1:] for row in report if row[0] == "rides_2024.zip"] == [
        (1, 1, "Ride-ID", "ride_id", 2, "kept"),
        (1, 2, "started_at", "start_time", 2, "kept"),
        (1, 3, "start_station_name", "start_station_name", 1, "kept"),
        (1, 4, "start_lat", "start_station_latitude", 1, "merged"),
        (1, 5, "Start Station Latitude", "start_station_latitude", 2, "merged"),
        (1, 6, "", None, 1, "unnamed"),
        (1, 7, "fee", "fee", 0, "all_null"),
        (2, 1, "tripduration", "duration", 1, "kept"),
        (2, 2, "usertype", "user_type", 1, "kept"),
        (2, 3, "Unnamed: 2", None, 1, "unnamed"),
        (2, 4, "Birth Year", "birth_year", 1, "kept"),
    ]
