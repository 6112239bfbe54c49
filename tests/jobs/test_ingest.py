"""Tests for trip, weather, college and station status ingestion. Malformed inputs are synthetic."""

import json
from datetime import date, datetime

import pytest

from dockpulse.operators.columns import union_all
from dockpulse.plans.ingest import refresh
from dockpulse.plans.ingest.clean_years import store_clean_years
from dockpulse.plans.ingest.colleges import college_feed_upsert
from dockpulse.plans.ingest.status_feed import status_feed_ingest
from dockpulse.plans.ingest.trip_store import (
    DELIVERY_ORDER,
    archive_ledger_resume,
    upsert_trips,
    trip_incremental_upsert,
    trip_store,
)
from dockpulse.plans.ingest.weather import weather_daily_upsert
from dockpulse.plans.quality import cleaning
from dockpulse.plans.quality.cleaning import clean_trips
from dockpulse.sources.tables import SCHEMAS
from dockpulse.sources.workspace import Table
from tests.helpers import make_ride_archive, collect_dicts, collect_tuples

CORRUPT_ARCHIVE = {
    "archive_name": "2024_13.zip",
    "published_at": datetime(2024, 1, 1),
    "content": b"PK",
}
ARCHIVES = [
    make_ride_archive(
        "2024_05.zip", date(2024, 6, 1), ("a", 2024), ("moved", 2024), ("", 2024)
    ),
    make_ride_archive("2024_06.zip", date(2024, 7, 1)),
    CORRUPT_ARCHIVE,
    make_ride_archive("2025_b.zip", date(2025, 2, 1), ("b", 2024), ("b", 2025)),
    make_ride_archive("2025_a.zip", date(2025, 2, 1), ("b", 2025), ("a", 2025)),
    make_ride_archive("2025_empty.zip", date(2025, 3, 1)),
    make_ride_archive("2023.zip", date(2025, 4, 1), ("a", 2023)),
]
EXISTING_TRIPS = [
    {
        "row_no": 1,
        "ride_id": "moved",
        "start_time": datetime(2023, 1, 1),
        "bike_id": "7",
    },
    {"row_no": 2, "ride_id": "old", "start_time": datetime(2022, 1, 3)},
    {"row_no": 3, "ride_id": "old", "start_time": datetime(2022, 1, 2)},
    {"row_no": 4, "start_time": datetime(2022, 1, 1)},
    {"row_no": 5},
]
EXPECTED_MERGED_ROWS = [
    ("2024_05.zip", 2, "moved"),
    ("2024_05.zip", 3, None),
    ("2025_a.zip", 2, "a"),
    ("2025_b.zip", 2, "b"),
    ("store", 3, "old"),
    ("store", 4, None),
    ("store", 5, None),
]


class SimulatedFailure(Exception):
    pass


def stop(*_, **__):
    raise SimulatedFailure


def make_weather_observation(day, fetch_no, value):
    return {
        "obs_date": date(2025, 12, day),
        "datatype": "TMAX",
        "value": value,
        "fetch_no": fetch_no,
    }


def make_document(document_id, feed, body):
    fetched_at = datetime(2025, 1, document_id)
    return {
        "document_id": document_id,
        "feed": feed,
        "fetched_at": fetched_at,
        "body": body,
    }


def collect_ride_lineage(trips_df):
    return collect_tuples(trips_df, "origin", "origin_no", "ride_id")


def test_upsert_replaces_entire_row_with_latest_record(
    spark, make_data, workspace, out_dir
):
    trips_df = trip_incremental_upsert(
        spark, make_data(trips=EXISTING_TRIPS, trip_archives=ARCHIVES), out_dir
    )
    assert collect_ride_lineage(trips_df) == EXPECTED_MERGED_ROWS
    assert trips_df.filter("bike_id IS NOT NULL").isEmpty()
    assert [row.origin_no for row in trip_store(workspace).read([2022]).collect()] == [
        4,
        3,
    ]
    summary = {"found": 6, "skipped": 0, "processed": 5, "rows_added": 7, "errors": 1}
    assert workspace.latest_report("collection") == summary


@pytest.mark.usefixtures("at_any_size")
def test_incremental_runs_with_failure_match_single_run(
    spark, make_data, workspace, out_dir, monkeypatch
):
    trip_incremental_upsert(
        spark, make_data(trips=EXISTING_TRIPS, trip_archives=ARCHIVES[:3]), out_dir
    )
    before = trip_store(workspace).version
    data_dir = make_data(trip_archives=ARCHIVES[3:])
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Table, "append", stop)
        trip_incremental_upsert(spark, data_dir, out_dir)

    assert (
        collect_ride_lineage(trip_incremental_upsert(spark, data_dir, out_dir))
        == EXPECTED_MERGED_ROWS
    )
    after = trip_store(workspace).version
    assert after.number == before.number + 1
    rewritten_years = {
        year for year in after.parts if after.parts[year] != before.parts.get(year)
    }
    assert rewritten_years == {"2024", "2025"}


def test_ingest_resumes_from_archive_ledger(spark, make_data):
    assert collect_tuples(
        archive_ledger_resume(spark, make_data(trip_archives=ARCHIVES))
    ) == [
        ("2024_05.zip", "skipped", 0, 2024, 5),
        ("2024_06.zip", "skipped", 0, 2024, 6),
        ("2024_13.zip", "failed", 0, 2024, None),
        ("2025_a.zip", "processed", 2, 2025, None),
        ("2025_b.zip", "processed", 2, 2025, None),
        ("2025_empty.zip", "empty", 0, 2025, None),
    ]


def test_weather_upsert_does_not_overwrite_existing_dates(
    spark, make_data, workspace, out_dir
):
    weather_daily_upsert(
        spark,
        make_data(weather_observations=[make_weather_observation(30, 2, 5.0)]),
        out_dir,
    )
    report = workspace.latest_report("weather_collection")
    assert (report["next_date"], report["up_to_date"]) == ("2025-12-31", False)

    new_rows = [
        make_weather_observation(31, 3, 7.0),
        make_weather_observation(30, 3, 9.0),
        make_weather_observation(1, 3, 1.0),
    ]
    daily_df = weather_daily_upsert(
        spark, make_data(weather_observations=new_rows), out_dir
    )
    assert [row.tmax for row in daily_df.collect()] == [1, 5, 7]
    assert workspace.latest_report("weather_collection")["up_to_date"]


def test_college_upsert_is_noop_for_empty_feed(spark, make_data, workspace, out_dir):
    body = json.dumps({"features": [{"attributes": {"OBJECTID": 1, "Name": "New"}}]})
    data_dir = make_data(
        colleges=[{"objectid": 1, "city": "Old"}],
        feed_documents=[make_document(1, "colleges", body)],
    )
    college_feed_upsert(spark, data_dir, out_dir)
    make_data(feed_documents=[make_document(2, "colleges", '{"features": []}')])
    merged_df = college_feed_upsert(spark, data_dir, out_dir)
    assert collect_tuples(merged_df, "name", "city", "document_id") == [
        ("New", None, 1)
    ]
    assert workspace.table("raw/colleges").version.number == 1


def test_malformed_status_documents_are_recorded(spark, make_data, workspace, out_dir):
    bodies = ['{"data": {"stations": [{}, {"station_id": "S"}]}}', "<html>"]
    documents = [
        make_document(n, "station_status", body) for n, body in enumerate(bodies, 1)
    ]
    status_df = status_feed_ingest(spark, make_data(feed_documents=documents), out_dir)
    assert collect_tuples(status_df, "entry_no", "station_id") == [(2, "S")]
    malformed_df = workspace.table("unreadable_status_documents", "json").read()
    assert collect_tuples(malformed_df, "document_id") == [(2,)]


@pytest.fixture
def daily_inputs(make_data):
    return make_data(
        trips=EXISTING_TRIPS,
        trip_archives=ARCHIVES,
        weather_observations=[make_weather_observation(1, 1, 5.0)],
        colleges=[],
        feed_documents=[],
    )


def test_daily_refresh_is_idempotent(spark, daily_inputs):
    assert collect_tuples(refresh.daily_refresh_run(spark, daily_inputs)) == [
        ("colleges", 0, 0, "no_raw_data", "no_raw_data", False, False),
        ("trips", 7, 4, "processed_missing", "up_to_date", True, False),
        ("weather", 1, 1, "processed_missing", "up_to_date", False, False),
    ]


def test_refresh_skips_deduplication_of_stored_rides_with_ids(
    spark, daily_inputs, monkeypatch
):
    deduplicate = cleaning.deduplicate
    compared_ids = set()

    def deduplicate_spy(df, key, order):
        compared_ids.update(row.ride_id for row in df.collect())
        return deduplicate(df, key, order)

    monkeypatch.setattr(cleaning, "deduplicate", deduplicate_spy)
    assert refresh.daily_refresh(spark, daily_inputs).first().clean_rows == 4
    assert compared_ids <= {None}


def test_initial_load_deduplicates_only_repeated_ride_ids(
    frame, workspace, monkeypatch
):
    compared_row_numbers = []

    def deduplicate_spy(df, *args, keep):
        compared_row_numbers.extend(row.origin_no for row in df.collect())
        return cleaning.deduplicate(df, *args, keep)

    monkeypatch.setattr(
        "dockpulse.plans.ingest.trip_store.deduplicate", deduplicate_spy
    )
    rides_df = frame(
        "origin_no LONG, ride_id STRING", (1, "a"), (2, "b"), (3, "a"), (4, None)
    )
    empty_trips_df = frame(f"{SCHEMAS['trips']}, published_at TIMESTAMP_NTZ")
    store = trip_store(workspace)
    incoming_df = union_all(
        [rides_df.selectExpr("*", "'file' AS origin"), empty_trips_df]
    )
    upsert_trips(store, incoming_df, cheap_to_read=True)
    assert collect_tuples(store.read(), "origin_no") == [(2,), (3,), (4,)]
    assert sorted(compared_row_numbers) == [1, 3]


def test_refresh_resumes_after_failure(
    spark, daily_inputs, make_data, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setitem(refresh.CLEANERS, "trips", stop)
        refresh.daily_refresh(spark, daily_inputs, out_dir)
    make_data(weather_observations=[make_weather_observation(2, 2, 6.0)])

    trips, weather, _ = collect_dicts(
        refresh.daily_refresh(spark, daily_inputs, out_dir)
    )
    assert (trips["raw_rows"], trips["clean_rows"], trips["reason"]) == (
        7,
        4,
        "processed_missing",
    )
    assert (weather["clean_rows"], weather["reason"]) == (2, "raw_updated")
    assert (trips["drift_due"], trips["drift_pending"]) == (False, True)
    assert not refresh.daily_refresh(spark, daily_inputs, out_dir).first().drift_pending


def test_cleaning_rewrites_only_affected_year_partitions(frame, workspace):
    store = trip_store(workspace)
    previous_partitions = {}
    schema = """origin_no LONG, ride_id STRING, year INT, start_station_name STRING,
        end_station_name STRING"""
    empty_trips_df = frame(f"{SCHEMAS['trips']}, published_at TIMESTAMP_NTZ")

    def upsert_and_clean(*rides):
        incoming_df = frame(schema, *rides).selectExpr(
            "*",
            "'file' AS origin",
            "make_timestamp_ntz(year, 5, 1, 8, 0, 0) AS start_time",
            "1D AS end_station_latitude",
            "1D AS end_station_longitude",
        )
        upsert_trips(store, union_all([incoming_df, empty_trips_df]))
        cleaned_table = store_clean_years(store, workspace)
        assert collect_tuples(cleaned_table.read()) == collect_tuples(
            clean_trips(store.read(), DELIVERY_ORDER)
        )
        partitions = cleaned_table.version.parts
        rewritten_years = {
            year
            for year in partitions
            if partitions[year] != previous_partitions.get(year)
        }
        previous_partitions.update(partitions)
        return sorted(map(int, rewritten_years))

    initial_rides = [
        (11, "a", 2022, "A", "A"),
        (12, "b", 2023, "A", "B"),
        (13, None, 2024, "A", "A"),
    ]
    assert upsert_and_clean(*initial_rides, (14, "c", 2024, "A", "A")) == [
        2022,
        2023,
        2024,
    ]
    assert upsert_and_clean((15, "d", 2025, "A", "B"), (16, None, 2025, "A", "A")) == [
        2025
    ]
    # A new start station takes B's ID, and a null-ID trip that sorts earlier replaces the 2024 one.
    assert upsert_and_clean((17, "e", 2025, "C", "A"), (1, None, 2025, "A", "A")) == [
        2023,
        2024,
        2025,
    ]
