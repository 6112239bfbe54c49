from datetime import date
from math import sqrt

from dockpulse.plans.demand.features import demand_feature_matrix
from dockpulse.plans.demand.hourly import hourly_system_demand
from dockpulse.plans.demand.lookups import station_id_shares
from dockpulse.plans.demand.serving import station_demand_allocation
from dockpulse.plans.stations import history
from dockpulse.plans.stations.departures import top_station_departure_features
from tests.worked.rows import KM_PER_DEGREE, at, make_predictions, pickups, table, trips


def test_hourly_system_demand(run, expect):
    rides = trips(
        "ride_id start_time stop_time end_station_latitude user_type",
        ("a", at(8), at(8.25), 1.0, "member"),
        ("b", at(8.5), at(9.25), 3.0, "Member"),
        ("a", at(9), at(10), 1.0, "member"),
        ("a whole day", at(8), at(32), 1.0, "member"),
        ("incomplete", at(8), at(9), None, "member"),
    )
    result = run(hourly_system_demand, trips=rides)
    active_hour_row = (8, 2, 30.0, 15 * sqrt(2), 30.0, 2 * KM_PER_DEGREE, 0.5)
    duration_columns = "duration_mean duration_std duration_median"
    columns = f"hour ride_count {duration_columns} distance_mean member_ratio"
    expect(
        result,
        columns,
        *(active_hour_row if hour == 8 else (hour, *[0] * 6) for hour in range(24)),
    )


def test_demand_feature_matrix_uses_row_based_lags_across_missing_weather_date(
    run, expect
):
    readings = [("TMAX", 12.0), ("TMIN", 4.0), ("PRCP", 10.0)]
    observations = [
        (date(2025, 6, day), *reading) for day in (2, 4) for reading in readings
    ]
    weather = table("obs_date datatype value", *observations, fetch_no=1)
    counts = [1, *[0] * 22, 3, 7, *[0] * 23, 2]
    result = run(
        demand_feature_matrix, trips=pickups(counts), weather_observations=weather
    )
    lag_columns = (
        "rides_last_hour rides_same_hour_yesterday rides_rolling_3h rides_rolling_24h"
    )
    flag_columns = "is_cold is_rainy is_heavy_rain is_night"
    expect(
        result.filter("hour = 0"),
        f"day_of_week ride_count {lag_columns} temp_range {flag_columns} month_cos",
        (0, 1, 0, 0, 0.0, 0.0, 8.0, 1, 1, 0, 1, -1.0),
        (2, 2, 3, 1, 1.0, 4 / 24, 8.0, 1, 1, 0, 1, -1.0),
    )


def test_station_id_shares_and_summary_report(
    spark, make_data, expect, workspace, out_dir
):
    data_dir = make_data(trips=trips("start_station_id", *zip(["a", "b", "b", None])))
    shares = station_id_shares(spark, data_dir, out_dir)
    expect(shares, "place station_id rides share", (1, "b", 2, 0.5), (2, "a", 1, 0.25))
    summary = workspace.latest_report("station_id_shares")
    assert (summary["n"], summary["median"], summary["maximum"]) == (2, 0.375, 0.5)


def test_station_demand_allocation(run, expect):
    result = run(
        station_demand_allocation,
        trips=trips("start_station_name", *zip(["Park", "Park", "Park", "PIER"])),
        stations=table("station_id name", ("a", " Park"), ("b", "Pier"), ("c", "New")),
        prediction_log=make_predictions(
            "area_id predicted", (1, 999.0), (1, 80.0), (2, 22.0), (2, None)
        ),
    )
    expected = (
        ("a", "exact", 102, 77),
        ("b", "caseless", 102, 26),
        ("c", "default", 102, 1),
    )
    expect(result, "station_id matched system_rides predicted_demand", *expected)


def test_top_station_departure_features(run, expect):
    result = run(top_station_departure_features, trips=pickups([5, *[1] * 21, 4, 3, 2]))
    history_columns = "lag_1 lag_2 lag_24 rolling_6 historical_avg"
    columns = f"hour_start departures avg_seconds {history_columns} is_night"
    expect(result, columns, (at(24), 2, 360.0, 3, 4, 5, 2.0, 2.0, 1))


def test_station_history_window_bounds_are_inclusive(run, expect):
    hours = [(-168.5, -168), (-168, -167), (0, 1), (-24 * 85, -24 * 84)]
    rides = trips(
        "start_time stop_time end_station_id",
        *((at(start), at(stop), "a") for start, stop in hours),
    )
    hourly = run(history.station_history_hourly, trips=rides)
    daily = run(history.station_history_daily)
    assert (hourly.count(), daily.count()) == (169, 31)
    expected_hourly = (at(-168), 1, 1), (at(-167), 0, 1), (at(0), 1, 0)
    expect(hourly.filter("total > 0"), "hour_start pickups dropoffs", *expected_hourly)
    expected_daily = (
        (date(2025, 5, 25), 1, 0),
        (date(2025, 5, 26), 1, 2),
        (date(2025, 6, 2), 1, 0),
    )
    expect(daily.filter("total > 0"), "ride_date pickups dropoffs", *expected_daily)
    expected_weekly = (
        (date(2025, 3, 4), 0, 1),
        (date(2025, 5, 20), 2, 2),
        (date(2025, 5, 27), 1, 0),
    )
    expect(
        run(history.station_history_weekly),
        "week_start pickups dropoffs",
        *expected_weekly,
    )
