from datetime import date
from math import nan, sqrt

from dockpulse.plans.quality import college_audits, gaps, repeats, trip_profiles
from dockpulse.plans.quality.cleaning import weather_clean
from tests.worked.rows import at, add_row_ids, table, trips

TRIPS = trips(
    "ride_id user_type duration birth_year start_time",
    ("a", "member", -10.0, None, at(8)),
    ("b", "casual", 20.0, 1990.0, at(8)),
    ("c", None, nan, None, at(9)),
    ("c", None, None, None, at(9)),
    ("a", "member", 80.0, 1980.0, None),
)
COLLEGES = add_row_ids(
    "objectid",
    table("city numstudent", ("X", 0.0), ("X", 1000.0), ("X", 3000.0), (None, None)),
)
WEATHER = table(
    "obs_date datatype value fetch_no",
    (date(2025, 1, 1), "TMAX", 1.0, 1),
    (date(2025, 1, 1), "TMAX", 3.0, 1),
    (date(2025, 1, 2), "TMAX", 8.0, 1),
    (date(2025, 1, 3), "TMIN", -1.0, 1),
    (date(2025, 1, 3), "TMAX", 30.0, 2),
    (date(2025, 1, 4), "SNOW", 5.0, 1),
)


def test_weather_clean(run, expect):
    expected = (2.0, -1.0, None, 1), (5.0, -1.0, None, 1), (8.0, -1.0, None, 1)
    expect(
        run(weather_clean, weather_observations=WEATHER),
        "tmax tmin prcp filled",
        *expected
    )


def test_missing_value_imputation(run, expect):
    filled = run(gaps.fill_forward_backward, trips=TRIPS).filter("row_no IN (1, 4)")
    expected = (1, None, 1990), (4, 1990, 1980)
    expect(filled, "row_no birth_year_forward birth_year_backward", *expected)
    imputed = run(gaps.fill_missing_by_plan).filter("row_no = 3")
    columns = "user_type duration birth_year_zero birth_year_sum birth_year_std birth_year_var"
    expect(imputed, columns, ("member", 20.0, 0.0, 3970.0, sqrt(50), 50.0))


def test_dedup_rules_and_duplicate_report(run, expect):
    retained_rows_by_rule = {
        "all_columns": (1, 2, 3, 5),
        "keep_last": (2, 4, 5),
        "keep_none": (2,),
    }
    expected = (
        (rule, row_no)
        for rule, rows in retained_rows_by_rule.items()
        for row_no in rows
    )
    expect(run(repeats.trip_dedup_rules, trips=TRIPS), "dedup_rule row_no", *expected)
    expected = (
        ("all_columns", 1, 1, 40.0),
        ("auto", 1, 1, 40.0),
        ("ride_id", 2, 2, 80.0),
    )
    columns = "key_kind duplicate_groups extra_rows duplicate_pct"
    expect(run(repeats.trip_duplicate_report), columns, *expected)


def test_numeric_column_profiles(run, expect):
    profile = run(trip_profiles.trip_column_profile, trips=TRIPS).filter(
        "column_name = 'duration'"
    )
    expect(profile, "missing missing_pct distinct_values", (2, 40.0, 3))
    summary = run(trip_profiles.trip_numeric_summary).filter("column_name = 'duration'")
    expect(summary, "n mean std p25 p50 p75", (3, 30.0, sqrt(2100), 5.0, 20.0, 50.0))
    expected = ("elapsed", 0, None, 0, 0), ("recorded", 3, 78.8, 1, 1)
    outliers = run(trip_profiles.trip_duration_outliers)
    expect(outliers, "measure n p99 above_p99 non_positive", *expected)


def test_categorical_column_profiles(run, expect):
    top_values = run(trip_profiles.trip_top_values, trips=TRIPS).filter(
        "column_name = 'ride_id'"
    )
    expect(
        top_values,
        "place column_value frequency",
        (1, "a", 2),
        (2, "c", 2),
        (3, "b", 1),
    )
    hour_slices = run(trip_profiles.trip_representation_audit).filter(
        "dimension = 'hour'"
    )
    expect(
        hour_slices, "place slice rides percent", (1, "8", 2, 50.0), (2, "9", 2, 50.0)
    )


def test_correlations_use_pairwise_complete_rows(run, expect):
    tables = {"trips": TRIPS, "colleges": COLLEGES, "weather_observations": WEATHER}
    pairs = run(trip_profiles.correlation_matrices, **tables).filter(
        "column_a < column_b"
    )
    expect(
        pairs, "column_a column_b n correlation", ("birth_year", "duration", 2, -1.0)
    )


def test_college_audits(run, expect):
    audit = run(college_audits.college_concentration_audit, colleges=COLLEGES)
    expected = (None, "high", 0.0, 2, 0, None), ("X", "dominant", 100.0, 1, 1, 2000.0)
    columns = (
        "city concentration student_pct student_place zero_students nonzero_median"
    )
    expect(audit, columns, *expected)
    columns = "city colleges size_zero size_small size_medium size_large"
    expect(run(college_audits.college_size_by_city), columns, ("X", 3, 1, 1, 1, 0))
    sizes = run(college_audits.college_size_distribution)
    expect(sizes, "colleges college_pct", *[(0, 0.0)] * 2, *[(1, 25.0)] * 3)
    enrolment = run(college_audits.college_enrolment_summary)
    expect(
        enrolment,
        "column_name n p25",
        ("numstudent", 2, 1500.0),
        ("numstudents13", 0, None),
    )
    profile = run(college_audits.college_column_profile).filter("column_name = 'city'")
    expect(profile, "missing distinct_values", (1, 1))
