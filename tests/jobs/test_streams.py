"""Check that streaming jobs match batch results across micro-batches, failures and restarts."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from dockpulse.sources.workspace import Table
from dockpulse.streaming.predictions import stream_prediction_range_monitor
from dockpulse.streaming.status import stream_latest_station_status
from dockpulse.streaming.trips import (
    stream_archive_ingest,
    stream_hourly_station_demand,
    stream_trip_dedup,
)
from tests.helpers import (
    assert_same_rows,
    make_ride_archive,
    collect_dicts,
    run_duckdb_query,
    read_table_rows,
    collect_tuples,
)

STREAMS = {
    stream_hourly_station_demand: "trips",
    stream_trip_dedup: "trips",
    stream_latest_station_status: "station_status",
    stream_prediction_range_monitor: "prediction_log",
}


@pytest.fixture
def run_with_a_stop(spark, make_data, out_dir, monkeypatch):
    """Run three micro-batches, failing after the second is written but before Spark commits it."""
    original_write = Table.write

    def write_then_fail(table, *args, **kwargs):
        original_write(table, *args, **kwargs)
        if table.version.number == 2:
            raise RuntimeError("power cut")

    def run(job, table, batches):
        for rows in batches[:2]:
            data_dir = make_data(**{table: rows})
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(Table, "write", write_then_fail)
            job(spark, data_dir, out_dir, files_per_batch=1)
        return job(spark, make_data(**{table: batches[2]}), out_dir, files_per_batch=1)

    return run


@pytest.mark.parametrize("job", STREAMS)
def test_output_is_exactly_once_after_restart(odd_data, run_with_a_stop, job):
    rows = read_table_rows(odd_data, STREAMS[job])
    if job is stream_trip_dedup:
        rows.sort(key=lambda row: row["row_no"])
    third = len(rows) // 3
    result_df = run_with_a_stop(
        job, STREAMS[job], [rows[:third], rows[third:-third], rows[-third:]]
    )
    assert_same_rows(
        collect_dicts(result_df), run_duckdb_query(odd_data, job.__name__).to_pylist()
    )


def test_deduplicates_without_reading_previous_output(spark, make_data, monkeypatch):
    versions_read, original_read = [], Table.read
    monkeypatch.setattr(
        Table,
        "read",
        lambda self: versions_read.append(self.version.number) or original_read(self),
    )
    for batch in ({2: "a", 1: "a", 3: None}, {4: "a", 5: "b", 6: None}):
        data_dir = make_data(
            trips=[{"row_no": n, "ride_id": ride_id} for n, ride_id in batch.items()]
        )
    deduplicated_df = stream_trip_dedup(spark, data_dir, files_per_batch=1)
    assert collect_tuples(deduplicated_df, "row_no", "ride_id") == [
        (1, "a"),
        (3, None),
        (5, "b"),
        (6, None),
    ]
    assert versions_read == [2]


def test_late_arriving_archive_does_not_overwrite_newer_records(run_with_a_stop):
    # The corrupt archive is synthetic.
    corrupt_archive = make_ride_archive("2025_broken.zip", date(2025, 9, 1)) | {
        "content": b"PK"
    }
    batches = [
        [
            make_ride_archive(
                "2025_new.zip", date(2025, 3, 1), ("a", 2025), ("", 2025)
            ),
            corrupt_archive,
        ],
        [
            make_ride_archive(
                "2024_old.zip", date(2024, 3, 1), ("a", 2024), ("b", 2024), ("", 2024)
            )
        ],
        [make_ride_archive("2025_fix.zip", date(2025, 1, 1), ("b", 2025))],
    ]
    result_df = run_with_a_stop(stream_archive_ingest, "trip_archives", batches)
    assert collect_tuples(result_df, "archive_name", "record_no", "ride_id") == [
        ("2024_old.zip", 3, None),
        ("2025_fix.zip", 1, "b"),
        ("2025_new.zip", 1, "a"),
        ("2025_new.zip", 2, None),
    ]


def test_fleet_totals_match_latest_station_status(spark, odd_data, workspace, out_dir):
    latest = stream_latest_station_status(spark, odd_data, out_dir).collect()
    folder = workspace.folder / "fleet_totals"
    totals = folder.read_json(folder.names()[-1])
    assert totals["total_bikes"] == sum(row.num_bikes_available or 0 for row in latest)
    assert totals["full_stations"] == sum(row.is_full for row in latest)
