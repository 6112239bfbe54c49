"""Check drift and disparity statistics against reference implementations on Python lists."""

import json
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dockpulse.plans.demand.features import FEATURES, FLAG_FEATURES
from dockpulse.plans.evaluation.bias import forecast_disparity_tests
from dockpulse.plans.monitoring.assessment import NoDriftResultsError, assess_drift
from dockpulse.plans.monitoring.baselines import (
    monitoring_category_baselines,
    monitoring_numeric_baselines,
)
from dockpulse.plans.monitoring.daily import (
    demand_feature_drift,
    drift_injection_check,
    drift_monitoring_run,
)
from dockpulse.plans.monitoring.monthly import category_drift, monthly_drift_verdict
from dockpulse.plans.monitoring.reports import drift_report_features
from dockpulse.plans.monitoring.windows import select_drift_windows
from dockpulse.settings import AlertThresholds, Monitoring, DateSplits
from dockpulse.sources.tables import LOGGED_FLAG_FEATURES, LOGGED_NUMERIC_FEATURES
from tests import statistics_by_hand as by_hand
from tests.helpers import (
    assert_same_rows,
    get_distinct_predictions,
    group_rows,
    collect_dicts,
    run_duckdb_query,
    collect_tuples,
)
from tests.statistics_by_hand import get_non_null_values

TEST_START = date(2025, 10, 1)


@pytest.fixture(scope="module")
def months(odd_data):
    predictions = get_distinct_predictions(odd_data)
    return group_rows(
        [p | {"month": p["target_hour"].date().replace(day=1)} for p in predictions],
        "month",
    )


@pytest.fixture(scope="module")
def flag_ratings(months):
    training_rows = [
        row for month in months if month < TEST_START for row in months[month]
    ]
    drift_rows = []
    for month in (month for month in months if month >= TEST_START):
        for flag in LOGGED_FLAG_FEATURES:
            samples = get_non_null_values(training_rows, flag), get_non_null_values(
                months[month], flag
            )
            distance = by_hand.js_distance(*samples)
            severity = "insufficient"
            if len(samples[1]) >= 100:
                severity = (
                    "critical"
                    if distance > 0.2
                    else "warning" if distance > 0.1 else "none"
                )
            drift_rows.append(
                (
                    month,
                    flag,
                    *map(len, samples),
                    *by_hand.flag_test(*samples),
                    distance,
                    severity,
                )
            )
    return drift_rows


def test_category_drift(spark, odd_data, flag_ratings):
    result_df = category_drift(spark, odd_data)
    assert_same_rows(
        collect_dicts(result_df),
        [dict(zip(result_df.columns, row)) for row in flag_ratings],
    )


def test_monthly_verdict_counts_numeric_and_flag_features(
    spark, odd_data, flag_ratings
):
    numeric_drift = [
        tuple(row.values())
        for row in run_duckdb_query(odd_data, "feature_drift_psi").to_pylist()
    ]
    verdicts = collect_tuples(monthly_drift_verdict(spark, odd_data))
    for month, checked, critical, warning, names, *_ in verdicts:
        severities = {
            row[1]: row[-1] for row in numeric_drift + flag_ratings if row[0] == month
        }
        count = list(severities.values()).count
        assert checked == 16 - count("insufficient")
        assert (critical, warning) == (count("critical"), count("warning"))
        assert names == ",".join(
            sorted(f for f in severities if severities[f] in ("critical", "warning"))
        )
    assert [row[-2:] for row in verdicts[1:]] == [
        ("insufficient", False),
        ("critical", True),
    ]


def test_daily_run_reports_drifted_features(
    spark, odd_data, months, make_data, workspace, out_dir
):
    baseline = months[date(2024, 12, 1)]
    current = months[date(2025, 12, 1)]
    tests = dict.fromkeys(LOGGED_NUMERIC_FEATURES, by_hand.ks_test)
    tests |= dict.fromkeys(LOGGED_FLAG_FEATURES, by_hand.flag_test)
    p_values = {
        f: test(get_non_null_values(baseline, f), get_non_null_values(current, f))[1]
        for f, test in tests.items()
    }
    drifted = sorted(
        feature for feature, p in p_values.items() if p is not None and p < 0.05
    )

    [verdict] = collect_tuples(drift_monitoring_run(spark, odd_data, out_dir))
    assert verdict[:3] == (12, len(baseline), len(current))
    assert verdict[3:6] == (len(drifted), len(drifted) / 16, ",".join(drifted))
    assert verdict[-2:] == ("CRITICAL", "retrain")

    report = workspace.latest_report("drift")
    assert ", ".join(drifted[:5]) in report["alerts"][0]
    feed_dir = make_data(
        feed_documents=[{"feed": "drift_report", "body": json.dumps(report)}]
    )
    drift_scores = dict(
        collect_tuples(drift_report_features(spark, feed_dir), "feature", "drift_score")
    )
    assert drift_scores == {feature: p or 0 for feature, p in p_values.items()}


@pytest.mark.parametrize("order", [1, -1])
def test_saved_baseline_replaces_historical_prediction_log(
    spark, odd_data, months, make_data, workspace, out_dir, order
):
    for job in (monitoring_numeric_baselines, monitoring_category_baselines)[::order]:
        job(spark, odd_data, out_dir)
    metadata = workspace.latest_report("baseline")
    assert metadata["version"] == 2
    assert [month["baseline_month"] for month in metadata["skipped_as_too_small"]] == [
        3,
        9,
    ]

    recent_data_dir = make_data(prediction_log=months[date(2025, 12, 1)])
    verdict_df = drift_monitoring_run(spark, recent_data_dir, baseline_dir=out_dir)
    assert collect_tuples(verdict_df) == collect_tuples(
        drift_monitoring_run(spark, odd_data)
    )
    assert drift_monitoring_run(spark, recent_data_dir).isEmpty()


def test_falls_back_to_test_period_without_production_rows(frame):
    days = [
        date(2024, 10, 1),
        date(2024, 11, 1),
        date(2025, 10, 31),
        date(2025, 11, 30),
    ]
    df = frame("day DATE", *zip(days))
    for min_rows, month, baseline in [(1, 10, days[:1]), (2, 0, days[:2])]:
        windows = select_drift_windows(
            df, "day", Monitoring(min_baseline_rows=min_rows)
        )
        assert windows.baseline_month == month
        assert collect_tuples(df.filter(windows.baseline)) == list(zip(baseline))
        assert collect_tuples(df.filter(windows.current)) == list(zip(days[2:]))


def test_drift_test_error_does_not_block_other_tests(spark):
    baseline_df = spark.range(50).selectExpr(
        "'text' AS measure", "0 AS flag", "0 AS retired_flag"
    )
    current_df = baseline_df.drop("retired_flag").withColumn("flag", F.lit(1))
    result = assess_drift(
        baseline_df, current_df, ["measure"], ["flag", "retired_flag"]
    )
    assert list(result.errors) == ["numeric"]
    assert (
        [test.feature for test in result.features]
        == result.drifted_features
        == ["flag"]
    )
    assert any("Only 50 current rows" in alert for alert in result.alerts())
    assert (result.drift_share, result.untested_features) == (
        1 / 3,
        ["measure", "retired_flag"],
    )
    assert (
        assess_drift(baseline_df, baseline_df, ["measure"], ["flag"]).status
        == "WARNING"
    )


def test_publish_writes_report_and_raises_when_all_drift_tests_error(spark, workspace):
    df = spark.range(50).selectExpr("'text' AS measure")
    with pytest.raises(NoDriftResultsError, match="numeric test failed"):
        assess_drift(df, df, ["measure"], []).publish(workspace)
    assert workspace.latest_report("drift")["overall_status"] == "WARNING"


@pytest.mark.parametrize(("drifted", "status"), [(4, "HEALTHY"), (5, "WARNING")])
def test_five_drifted_features_trigger_warning_regardless_of_total(
    spark, drifted, status
):
    flags = [f"flag_{n}" for n in range(20)]
    baseline_df = spark.range(200).withColumns(dict.fromkeys(flags, F.lit(0)))
    current_df = baseline_df.withColumns(dict.fromkeys(flags[:drifted], F.lit(1)))
    assert assess_drift(baseline_df, current_df, [], flags).status == status


def test_baseline_month_is_configurable(frame):
    days = [date(2024, 7, 1), date(2024, 12, 1), date(2025, 12, 1)]
    df = frame("day DATE", *zip(days))
    for month, baseline in [(7, days[:1]), (0, days[:2])]:
        windows = select_drift_windows(
            df, "day", Monitoring(min_baseline_rows=1, baseline_month=month)
        )
        assert collect_tuples(df.filter(windows.baseline)) == list(zip(baseline))


def test_warning_count_threshold_triggers_retraining(spark, odd_data):
    warning_only_thresholds = dict.fromkeys(
        ("psi", "js_distance", "mean_shift_pct"), AlertThresholds(1e-9, 1e9)
    )
    for min_warnings in (None, 3):
        settings = Monitoring(
            warnings_to_retrain=min_warnings, **warning_only_thresholds
        )
        verdicts = monthly_drift_verdict(spark, odd_data, settings).collect()
        assert any(verdict.warning_features >= 3 for verdict in verdicts)
        assert all(
            v.retrain == bool(min_warnings and v.warning_features >= 3)
            for v in verdicts
        )


def test_rejects_out_of_order_thresholds_and_date_splits():
    with pytest.raises(ValueError, match="warning must come before critical"):
        AlertThresholds(0.5, 0.3)
    with pytest.raises(
        ValueError, match="test_start must come before production_start"
    ):
        DateSplits(test_start=date(2026, 1, 1))


def test_demand_feature_drift(spark, small_data):
    rows_by_month = group_rows(
        run_duckdb_query(small_data, "demand_feature_matrix").to_pylist(),
        "year",
        "month",
    )
    result_df = demand_feature_drift(spark, small_data)
    expected = []
    for feature in FEATURES:
        samples = [
            [round(x, 9) for x in get_non_null_values(rows_by_month[year, 12], feature)]
            for year in (2024, 2025)
        ]
        name = "chisquare" if feature in FLAG_FEATURES else "ks"
        statistic, p_value = (by_hand.ks_test if name == "ks" else by_hand.flag_test)(
            *samples
        )
        expected.append(
            (feature, 12, name, *map(len, samples), statistic, p_value, p_value < 0.05)
        )
    assert_same_rows(
        collect_dicts(result_df),
        [dict(zip(result_df.columns, row)) for row in expected],
    )


def test_injected_drift_is_detected_without_triggering_retraining(
    spark, small_data, workspace, out_dir
):
    shifted_rows = collect_dicts(drift_injection_check(spark, small_data, out_dir))
    predictions_by_id = {
        prediction["prediction_id"]: prediction
        for prediction in get_distinct_predictions(small_data)
        if datetime(2025, 10, 1) <= prediction["target_hour"] < datetime(2025, 12, 1)
    }
    assert sorted(get_non_null_values(shifted_rows, "prediction_id")) == sorted(
        predictions_by_id
    )
    flips = []
    for row in shifted_rows:
        original = predictions_by_id[row["prediction_id"]]
        assert row["hour"] == (original["target_hour"].hour + 3) % 24
        assert row["hour_sin"] == round(math.sin(2 * math.pi * row["hour"] / 24), 9)
        assert row["temp_avg"] == (
            None if original["temp_avg"] is None else original["temp_avg"] + 10
        )
        assert row["rides_last_hour"] == (
            original["rides_last_hour"] and original["rides_last_hour"] * 1.8
        )
        if original["is_weekend"] == 0:
            flips.append(row["is_weekend"])
        else:
            assert row["is_weekend"] == original["is_weekend"]
    assert abs(sum(flips) - 0.4 * len(flips)) < 2 * math.sqrt(len(flips))

    report = workspace.latest_report("drift")
    assert report["data_drift"]["feature_details"]["temp_avg"]["drift_detected"]
    assert report["context"]["drift_injected"]
    assert report["overall_status"] != "HEALTHY"
    assert report["recommended_action"] == "monitor"


def test_disparity_statistics_match_reference(spark, odd_data):
    predictions = run_duckdb_query(odd_data, "scored_predictions").to_pylist()
    for row in predictions:
        dry_cold = row["is_cold"] == 1 and 1 not in (row["is_rainy"], row["is_hot"])
        row |= {
            "adverse": row["is_heavy_rain"] == 1 or dry_cold,
            "weekend": row["is_weekend"] == 1,
        }
    weather_mae, day_type_mae = (
        {
            group: by_hand.mae(rows)
            for group, rows in group_rows(predictions, column).items()
        }
        for column in ("adverse", "weekend")
    )
    period_errors = [
        by_hand.errors(rows) for rows in group_rows(predictions, "day_period").values()
    ]
    ss_within = sum(len(errors) * errors.var() for errors in period_errors)
    ss_between = len(predictions) * by_hand.errors(predictions).var() - ss_within
    dof = len(period_errors) - 1, len(predictions) - len(period_errors)
    f_statistic = ss_between / dof[0] / (ss_within / dof[1])
    adverse_ratio = weather_mae[True] / weather_mae[False]
    weekend_ratio = max(day_type_mae.values()) / min(day_type_mae.values())
    p_value = round(by_hand.f_tail(f_statistic, *dof), 6)
    assert collect_tuples(forecast_disparity_tests(spark, odd_data)) == [
        ("adverse_weather", pytest.approx(adverse_ratio), None, adverse_ratio > 1.2),
        ("period_anova", pytest.approx(f_statistic), p_value, p_value < 0.05),
        ("weekday_weekend", pytest.approx(weekend_ratio), None, weekend_ratio > 1.15),
    ]


def test_disparity_statistics_are_null_with_fewer_than_two_groups(spark, make_data):
    predictions = [
        {"prediction_id": n, "actual": 1.0, "predicted": float(n)} for n in range(3)
    ]
    result_df = forecast_disparity_tests(spark, make_data(prediction_log=predictions))
    assert (
        collect_tuples(result_df, "statistic", "p_value", "flagged")
        == [(None, None, False)] * 3
    )
