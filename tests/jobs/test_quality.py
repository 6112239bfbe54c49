"""Tests for cleaning and profiling reports, and for results with no exact SQL reference."""

import math
from collections import Counter

import pytest

from dockpulse.plans.demand.hourly import approx_hourly_medians
from dockpulse.plans.quality.cleaning import colleges_clean, trips_clean
from dockpulse.plans.quality.trip_profiles import (
    approx_trip_distinct_counts,
    trip_seeded_sample,
)
from tests.helpers import (
    group_rows,
    collect_dicts,
    run_duckdb_query,
    read_table_rows,
    collect_tuples,
)
from tests.statistics_by_hand import get_non_null_values

COMPLETE_TRIP_FIELDS = {
    "start_station_name": "A",
    "end_station_name": "B",
    "end_station_latitude": 1.0,
    "end_station_longitude": 2.0,
}


def test_cleaning_reports_row_counts_per_stage(spark, make_data, workspace, out_dir):
    trips = [
        {
            **COMPLETE_TRIP_FIELDS,
            "row_no": 1,
            "ride_id": "r",
            "end_station_latitude": math.nan,
        },
        {
            **COMPLETE_TRIP_FIELDS,
            "row_no": 2,
            "ride_id": "r",
            "start_station_name": "C",
        },
        {**COMPLETE_TRIP_FIELDS, "row_no": 3, "ride_id": "r"},
    ]
    cleaned_df = trips_clean(spark, make_data(trips=trips), out_dir)
    assert collect_tuples(
        cleaned_df, "row_no", "start_station_id", "end_station_id"
    ) == [(2, 2, 3)]
    report = workspace.latest_report("trips_cleaning")
    assert report["rows"] == {"read": 3, "complete": 2, "kept": 1, "removed": 2}
    assert (report["nulls_left"]["ride_id"], report["nulls_left"]["bike_id"]) == (0, 1)


def test_cleaning_can_fail_on_nulls(spark, make_data, workspace, out_dir):
    with pytest.raises(ValueError, match="bike_id"):
        trips_clean(
            spark,
            make_data(trips=[COMPLETE_TRIP_FIELDS | {"row_no": 1}]),
            out_dir,
            fail_on_nulls=True,
        )
    assert not workspace.table("cleaned/trips").exists()


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [(trips_clean, "trips", "end_station_name"), (colleges_clean, "colleges", "cost")],
)
def test_cleaning_error_includes_missing_column_name(
    spark, tiny_data, out_dir, job, table, column
):
    incomplete_df = spark.read.parquet(f"{tiny_data}/{table}.parquet").drop(column)
    incomplete_df.write.parquet(f"{out_dir}/{table}.parquet")
    with pytest.raises(ValueError, match=column):
        job(spark, out_dir)


def test_samples_have_exact_size_and_are_unbiased_and_deterministic(
    spark, odd_data, make_data
):
    trips = read_table_rows(odd_data, "trips")
    sample_df = trip_seeded_sample(spark, odd_data, size=500)
    samples = group_rows(collect_dicts(sample_df), "sample_name")
    for name, size in {"fixed": 500, "fraction": len(trips) * 4 // 5}.items():
        assert sorted(get_non_null_values(samples[name], "draw_no")) == list(
            range(1, size + 1)
        )
        assert len(set(get_non_null_values(samples[name], "row_no"))) == size
        fraction = size / len(trips)
        sample_counts = Counter(get_non_null_values(samples[name], "user_type"))
        for user_type, total in Counter(
            get_non_null_values(trips, "user_type")
        ).items():
            assert abs(sample_counts[user_type] - total * fraction) < 4 * math.sqrt(
                total * fraction * (1 - fraction)
            )

    make_data(trips=trips[900:][::-1])
    reordered_data_dir = make_data(trips=trips[:900])
    assert collect_tuples(
        trip_seeded_sample(spark, reordered_data_dir, size=500)
    ) == collect_tuples(sample_df)


def test_approx_distinct_counts_per_month(spark, odd_data):
    trips = read_table_rows(odd_data, "trips")
    trips_with_month = [
        trip | {"month": f"{trip['start_time']:%Y-%m}"}
        for trip in trips
        if trip["start_time"]
    ]
    trips_by_period = group_rows(trips_with_month, "month") | {"all": trips}
    estimates = collect_tuples(approx_trip_distinct_counts(spark, odd_data))
    assert len(estimates) == 4 * len(trips_by_period)
    for period, column, non_null_count, estimate in estimates:
        values = get_non_null_values(trips_by_period[period], column)
        assert (non_null_count, estimate) == (len(values), len(set(values)))


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, make_data
):
    trips = [{"row_no": n, "ride_id": f"r{n}"} for n in range(100_000)]
    estimates = [
        approx_trip_distinct_counts(spark, make_data(trips=rows))
        .filter("column_name = 'ride_id'")
        .first()
        .distinct_estimate
        for rows in (trips, trips[::-3])
    ]
    assert estimates[0] == estimates[1] == pytest.approx(100_000, rel=0.03)


def test_approx_medians_are_within_rank_tolerance(spark, odd_data):
    rides = [
        ride | {"hour": ride["start_time"].replace(minute=0, second=0, microsecond=0)}
        for ride in run_duckdb_query(odd_data, "first_rides").to_pylist()
        if 0 < (ride["ride_minutes"] or 0) < 1440
    ]
    rides_by_hour = group_rows(rides, "hour")
    actual = collect_tuples(approx_hourly_medians(spark, odd_data))
    assert len(actual) == len(rides_by_hour)
    for hour, n, mean, estimate in actual:
        minutes = sorted(get_non_null_values(rides_by_hour[hour], "ride_minutes"))
        assert (n, mean) == (len(minutes), pytest.approx(sum(minutes) / n))
        assert (
            minutes[math.ceil(0.49 * n) - 1] - 1e-9
            <= estimate
            <= minutes[int(0.51 * n)] + 1e-9
        )
