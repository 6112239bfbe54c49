"""Tests for routes, station share statistics and nearby colleges, with hand-calculated results."""

import math
from statistics import stdev

from dockpulse.plans.demand.lookups import station_share_summary
from dockpulse.plans.demand.routes import popular_routes
from dockpulse.plans.stations.colleges import station_college_features
from tests.worked.rows import KM_PER_DEGREE, table, trips


def test_popular_routes_handles_ties_round_trips_and_one_way_routes(run, expect):
    rides = trips("start_station_name end_station_name", "BA", "BA", "AB", "AA", "Aa")
    expect(
        run(popular_routes, trips=rides),
        "place start_station_name end_station_name rides share return_rides start_place",
        (1, "B", "A", 2, 0.4, 1, 1),
        (2, "A", "A", 1, 0.2, 1, 1),
        (3, "A", "B", 1, 0.2, 2, 2),
        (4, "A", "a", 1, 0.2, 0, 3),
    )


def test_share_summary_counts_each_station_once(run, expect):
    expect(
        run(station_share_summary, trips=trips("start_station_name", *"AAAAAAABBC")),
        "stations rides mean std minimum q25 median q75 maximum",
        (3, 10, 1 / 3, stdev([0.1, 0.2, 0.7]), 0.1, 0.15, 0.2, 0.45, 0.7),
    )


def test_college_features_exclude_duplicates_and_missing_coordinates(run, expect):
    stations = table(
        "station_id lon", ("a", 0.0), ("far", 10.0), lat=0.0, name="", area_id=1
    )
    colleges = table(
        "objectid name longitude numstudent",
        (1, "east", 0.001, 100.0),
        (2, "west", -0.001, None),
        (3, "east", 0.0, 300.0),
        (4, "unplaced", None, 500.0),
        (5, "unplaced", 0.0, 700.0),
        (6, "remote", 1.0, 900.0),
        latitude=0.0,
    )
    rides = trips("start_station_id", "a", "a", "A")
    expect(
        run(
            station_college_features, stations=stations, colleges=colleges, trips=rides
        ),
        "station_id nearest_objectid nearest_km colleges_near students_near student_density rides",
        ("a", 1, 0.001 * KM_PER_DEGREE, 2, 600.0, 600 / math.pi, 2),
        ("far", 6, 9 * KM_PER_DEGREE, 0, 0.0, 0.0, 0),
    )


def test_stations_are_retained_when_colleges_table_is_empty(run, expect):
    stations = table("station_id", "a", lat=0.0, lon=0.0, name="", area_id=1)
    expect(
        run(station_college_features, stations=stations, colleges=[], trips=[]),
        "station_id nearest_objectid nearest_km near_any_college students_near",
        ("a", None, None, False, 0.0),
    )
