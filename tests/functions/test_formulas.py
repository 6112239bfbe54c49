import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dockpulse.functions.geo import EARTH_RADIUS_KM, haversine
from dockpulse.functions.scores import ErrorMetrics
from dockpulse.functions.significance import chi_square_tail, f_tail, kolmogorov_tail
from dockpulse.functions.times import hour_start, seconds_between, week_start
from tests import statistics_by_hand as by_hand


@pytest.mark.usefixtures("daylight_saving_zone")
def test_timestamp_arithmetic_ignores_session_timezone(frame):
    dst_gap_row = (datetime(2024, 3, 10, 2, 59, 59, 500_000), datetime(2024, 3, 10, 3))
    df = frame("start TIMESTAMP_NTZ, stop TIMESTAMP_NTZ", dst_gap_row)
    actual = df.select(hour_start("start"), seconds_between("start", "stop")).first()
    assert actual == (datetime(2024, 3, 10, 2), 0.5)


def test_weeks_run_from_tuesday_to_monday(frame):
    sunday_to_tuesday = frame(
        "day DATE", *((date(2025, 6, day),) for day in (8, 9, 10))
    )
    week_starts = sunday_to_tuesday.select(week_start("day")).collect()
    assert [row[0].day for row in week_starts] == [3, 3, 10]


def test_haversine_handles_edge_cases(frame):
    df = frame(
        "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE",
        (5.0, 5.0, 5.0, 5.0),
        (0.0, 179.5, 0.0, -179.5),
        (12.0, 30.0, -12.0, -150.0),
        (None, 0.0, 0.0, 0.0),
    )
    actual = df.select(haversine(("a", "b"), ("c", "d"), EARTH_RADIUS_KM)).collect()
    antipodal_km = math.pi * EARTH_RADIUS_KM
    assert [row[0] for row in actual] == pytest.approx(
        [0, antipodal_km / 180, antipodal_km, None]
    )


def test_error_metrics_ignore_rows_with_nulls(frame):
    df = frame(
        "actual DOUBLE, predicted DOUBLE",
        (1.0, 2.0),
        (3.0, 0.0),
        (None, 9.0),
        (9.0, None),
    )
    errors = ErrorMetrics()
    actual = df.agg(
        errors.bias(), errors.mae(), errors.rmse(), errors.mape(), errors.r2()
    ).first()
    assert list(actual) == pytest.approx([-1, 2, math.sqrt(5), 62.5, -4])


def test_r2_of_constant_values(frame):
    df = frame(
        "name STRING, actual DOUBLE, predicted DOUBLE",
        *[("hit", 0.1, 0.1), ("missed", 0.1, 0.2)] * 3,
        ("single", 0.1, 0.1),
    )
    actual = (
        df.groupBy("name")
        .agg(ErrorMetrics().r2(), ErrorMetrics().finite_r2())
        .collect()
    )
    assert sorted(actual) == [
        ("hit", None, 1),
        ("missed", None, 0),
        ("single", None, None),
    ]


def test_kolmogorov_tail(frame):
    df = frame("gap DOUBLE", *zip([0.0, 0.05, 0.11, 0.5, 1.0, 1.3581, 3.0, 400.0]))
    for statistic, p_value in df.select("gap", kolmogorov_tail(F.col("gap"))).collect():
        assert p_value == pytest.approx(by_hand.kolmogorov_tail(statistic), abs=1e-9)


def test_chi_square_tail_matches_closed_forms(frame):
    closed_forms = {
        1: lambda x: math.erfc(math.sqrt(x / 2)),
        2: lambda x: math.exp(-x / 2),
        4: lambda x: math.exp(-x / 2) * (1 + x / 2),
    }
    points = [
        (x, dof) for x in (0.0, 1e-9, 0.5, 3.84, 40.0, 1e12) for dof in closed_forms
    ]
    df = frame("x DOUBLE, k INT", *points).select(
        "*", chi_square_tail(F.col("x"), F.col("k"))
    )
    for x, dof, p_value in df.collect():
        assert p_value == pytest.approx(closed_forms[dof](x), abs=1e-8)


def test_f_tail_matches_numerical_integration(frame):
    points = [
        (x, a, b)
        for x in (0.0, 0.3, 2.4, 30.0)
        for a in (1, 3, 4)
        for b in (1, 7, 5000)
    ]
    df = frame(
        "x DOUBLE, a BIGINT, b BIGINT", *points, (3.0, 2, 10**13), (1e9, 4, 10**6)
    )
    *typical_rows, large_sample, extreme_tail = df.select(
        "*", f_tail(*map(F.col, "xab"))
    ).collect()
    for x, a, b, p_value in typical_rows:
        assert p_value == pytest.approx(by_hand.f_tail(x, a, b), abs=1e-7)
    assert (large_sample[-1], extreme_tail[-1]) == pytest.approx(
        (math.exp(-3), 0), abs=1e-8
    )
