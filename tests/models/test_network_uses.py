"""Tests for the network model's training curve, request predictions and sensitivity report."""

import math
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from dockpulse.operators.trees import GBTConfig, RandomForestConfig, TreeModel
from dockpulse.plans.demand.bias_features import (
    BIAS_FEATURES,
    TrainingQuantiles,
    split_by_date,
)
from dockpulse.plans.demand.features import FEATURES
from dockpulse.plans.models.analysis import (
    NO_FINDINGS_MESSAGE,
    model_sensitivity_report,
)
from dockpulse.plans.models.curve import boosted_training_curve
from dockpulse.plans.models.requests import (
    build_request_features,
    request_model_predictions,
    scale_to_stations,
)
from tests.helpers import (
    group_rows,
    collect_dicts,
    run_duckdb_query,
    read_table_rows,
    collect_tuples,
)

FAST_SETTINGS = GBTConfig(max_trees=4, max_depth=4)


def test_training_curve_matches_saved_best_model(spark, small_data, workspace, out_dir):
    grid = [replace(FAST_SETTINGS, max_depth=1), FAST_SETTINGS]
    rounds = boosted_training_curve(spark, small_data, out_dir, grid=grid).collect()
    [best] = [row for row in rounds if row.is_best]
    assert [row.round_no for row in rounds] == [1, 2, 3, 4]
    assert best == min(rounds, key=lambda row: row.validation_rmse)

    model = TreeModel.load(workspace, "boosted_network")
    assert (model.settings, model.size()["trees"]) == (FAST_SETTINGS, best.round_no)
    hourly_df = split_by_date(
        spark.createDataFrame(run_duckdb_query(small_data, "demand_feature_matrix"))
    )
    abs_errors = {
        name: np.array([abs(row["predicted"] - row["ride_count"]) for row in rows])
        for name, rows in group_rows(
            collect_dicts(model.predict(hourly_df)), "split_name"
        ).items()
    }
    for name in ("train", "validation"):
        assert best[f"{name}_rmse"] == pytest.approx(
            math.sqrt(np.mean(abs_errors[name] ** 2))
        )
        assert best[f"{name}_rows"] == len(abs_errors[name])
    reported = [best.median_error, best.p90_error, best.p95_error, best.max_error]
    assert reported == pytest.approx(
        np.percentile(abs_errors["test"], [50, 90, 95, 100])
    )
    assert workspace.latest_report("training_curve")["best_round"] == best.round_no


def test_builds_all_model_features_from_request(frame):
    request_df = frame(
        """request_id BIGINT, station_id STRING, local_hour TIMESTAMP_NTZ, base_rides BIGINT,
        temperature DOUBLE, precipitation DOUBLE""",
        (1, "a", datetime(2025, 6, 2, 8), 10, 10.0, 0.5),
    )
    [features] = collect_dicts(
        build_request_features(request_df, TrainingQuantiles(2, 9, 20))
    )
    assert None not in [features[name] for name in (*FEATURES, *BIAS_FEATURES)]
    expected = {
        "rides_same_hour_yesterday": 10,
        "rides_rolling_3h": 11,
        "rides_rolling_24h": 80,
        "demand_volatility": 1,
        "temp_range": 40 / 9,
        "is_cold": 0,
        "is_rainy": 1,
        "weekday_morning_rush": 1,
        "high_demand_flag": 1,
        "hour_group": 1,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_scores_are_scaled_to_listed_and_unlisted_stations(frame):
    scored_df = frame(
        "station_id STRING, score DOUBLE", ("a", 5.0), ("a", -9.0), ("b", 400.0)
    )
    scaled_df = scale_to_stations(
        scored_df, frame("station_id STRING, share DOUBLE", ("a", 0.5))
    )
    assert collect_tuples(scaled_df) == [
        ("a", -9, 0.5, 0, "medium"),
        ("a", 5, 0.5, 3, "high"),
        ("b", 400, 0.005, 2, "high"),
    ]


def test_scores_every_request_with_a_station(spark, small_data, workspace, out_dir):
    predictions = collect_dicts(
        request_model_predictions(
            spark, small_data, out_dir, contenders=[FAST_SETTINGS]
        )
    )
    estimates = run_duckdb_query(small_data, "request_demand_estimates").to_pylist()
    actual = sorted(
        (p["request_id"], p["local_hour"], p["rides_last_hour"]) for p in predictions
    )
    assert actual == sorted(
        (e["request_id"], e["local_hour"], e["base_rides"]) for e in estimates
    )
    for group in group_rows(predictions, "local_hour", "temp_avg", "prcp").values():
        [score] = {row["score"] for row in group}
        assert math.isfinite(score)

    predict_requests = group_rows(
        read_table_rows(small_data, "rider_requests"), "kind"
    )["predict"]
    report = workspace.latest_report("serving")
    assert report["refused_requests"] == len(predict_requests) - len(predictions)
    assert (
        report["model_version"] == workspace.latest_report("mitigated_model")["version"]
    )
    rescored_df = request_model_predictions(spark, small_data, model_dir=out_dir)
    scores = sorted((row["request_id"], row["score"]) for row in predictions)
    assert collect_tuples(rescored_df, "request_id", "score") == scores


def test_sensitivity_report_identifies_stump_split_feature(
    spark, small_data, workspace, out_dir
):
    stump = RandomForestConfig(max_trees=1, max_depth=1, split_features="all")
    rows = collect_dicts(
        model_sensitivity_report(spark, small_data, out_dir, contenders=[stump])
    )
    used, *unused = workspace.latest_report("best_model")["importances"]
    sections = group_rows(rows, "section")
    for name in ("shapley", "permutation"):
        assert [row["item"] for row in sections[name]] == [used, *sorted(unused)[:9]]
        assert [row["score"] > 0 for row in sections[name]] == [True] + 9 * [False]
    assert [row["place"] for row in sections["sensitivity"]] == list(range(1, 11))
    for row in sections["sensitivity"]:
        assert row["finding"] == ("high_sensitivity" if row["score"] > 10 else None)
    assert [row["item"] for row in sections["stability"]] == ["1", "2", "5", "10"]
    for row in sections["stability"]:
        assert row["finding"] == ("instability" if row["score"] < 0.9 else None)

    min_correlation = min(row["score"] for row in sections["stability"])
    assert {(row["model"], row["robust"]) for row in rows} == {
        ("forest", min_correlation > 0.95)
    }
    report = workspace.latest_report("sensitivity_analysis")
    assert report["least_correlation"] == min_correlation
    assert len(set(report["findings"]) - {NO_FINDINGS_MESSAGE}) == sum(
        bool(row["finding"]) for row in rows
    )
    assert workspace.table("feature_sweep").read().count() == 24 + 7 + 4 * 2 + 20
