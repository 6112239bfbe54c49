"""Tests for the hourly network demand models, evaluated on held-out hours."""

import math
from dataclasses import replace
from statistics import median
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from dockpulse.operators.trees import (
    GBTConfig,
    TrainingDataset,
    RandomForestConfig,
    TreeModel,
)
from dockpulse.plans.demand.bias_features import BIAS_FEATURES, split_by_date
from dockpulse.plans.demand.features import FEATURES, NUMERIC_FEATURES
from dockpulse.plans.models.network import (
    NETWORK_GBT_CONFIG,
    demand_holdout_models,
    demand_model_training,
    train_candidate_models,
)
from dockpulse.plans.models.production import (
    check_production_model,
    production_model_check,
)
from dockpulse.plans.models.weekly import WeeklyTrainingJob, bias_mitigated_retraining
from dockpulse.settings import PromotionRules, DateSplits
from tests.helpers import group_rows, collect_dicts, run_duckdb_query, collect_tuples
from tests.statistics_by_hand import mae, r2

HOUR_KEY_COLUMNS = ("ride_date", "hour")
FAST_SETTINGS = GBTConfig(max_trees=2, max_depth=4)


@pytest.fixture(scope="module")
def matrix(spark, small_data):
    return spark.createDataFrame(
        run_duckdb_query(small_data, "demand_feature_matrix")
    ).cache()


def test_saves_best_model(spark, small_data, workspace, out_dir):
    rows_by_model = group_rows(
        collect_dicts(demand_model_training(spark, small_data, out_dir)), "model"
    )
    best_name = max(rows_by_model, key=lambda name: r2(rows_by_model[name]))
    assert set(rows_by_model) == {"boosted", "forest"}
    for name, rows in rows_by_model.items():
        assert {row["ride_date"].month for row in rows} == {10, 11}
        assert r2(rows) > 0.65
        assert (rows[0]["test_r2"], rows[0]["test_mae"]) == pytest.approx(
            (r2(rows), mae(rows))
        )
        assert {row["is_best"] for row in rows} == {name == best_name}
        report = workspace.latest_report("training")["models"][name]
        assert set(report) == {"settings", "fitted", "train", "validation", "test"}
        abs_errors = [abs(row["actual"] - row["predicted"]) for row in rows]
        assert report["test"]["median_error"] == pytest.approx(median(abs_errors))
    model_card = workspace.latest_report("best_model")
    assert (model_card["family"], model_card["features"]) == (best_name, list(FEATURES))


def test_fit_is_unaffected_by_failed_candidate_or_test_labels(matrix, workspace):
    split_df = split_by_date(matrix)
    expected = collect_tuples(
        train_candidate_models(split_df, workspace, "best", [FAST_SETTINGS]),
        *HOUR_KEY_COLUMNS,
        "predicted",
    )
    relabelled_df = split_df.withColumn(
        "ride_count", F.expr("if(split_name = 'test', hour, ride_count)")
    )
    result_df = train_candidate_models(
        relabelled_df,
        workspace,
        "best",
        [RandomForestConfig(max_depth=99), FAST_SETTINGS],
    )
    assert collect_tuples(result_df, *HOUR_KEY_COLUMNS, "predicted") == expected
    assert "error" in workspace.latest_report("training")["models"]["forest"]


def test_holdout_split_sizes_and_metrics(spark, small_data, matrix, workspace, out_dir):
    row_counts = {
        "random": matrix.count(),
        "busy_hours": matrix.filter("ride_count > 0").count(),
    }
    config = replace(NETWORK_GBT_CONFIG, max_trees=10)
    for row in demand_holdout_models(
        spark, small_data, out_dir, model=config
    ).collect():
        n = row_counts.pop(row.holdout)
        assert (row.train_rows, row.test_rows) == (
            n - math.ceil(n / 5),
            math.ceil(n / 5),
        )
        assert row.test_mae <= row.test_rmse < row.mean_rmse
        assert row.test_r2 >= PromotionRules().min_r2
        assert (
            workspace.table(f"{row.holdout}_predictions").read().count()
            == row.test_rows
        )
    assert not row_counts


def test_stages_train_concurrently_and_match_sequential_retraining(
    matrix, workspace, monkeypatch
):
    job = WeeklyTrainingJob(workspace, [FAST_SETTINGS])
    barrier = Barrier(2)
    original_fit = TrainingDataset.fit

    def fit_after_barrier(dataset, settings):
        barrier.wait(timeout=120)
        return original_fit(dataset, settings)

    def collect_predictions():
        test_df = workspace.table("training_rows").read().filter("split_name = 'test'")
        scored_df = TreeModel.load(workspace, "mitigated").predict(test_df)
        return collect_tuples(scored_df, *HOUR_KEY_COLUMNS, "predicted")

    job.prepare(matrix)
    with monkeypatch.context() as patch:
        patch.setattr(TrainingDataset, "fit", fit_after_barrier)
        job.train_and_retrain()
    concurrent_predictions = collect_predictions()
    job.retrain()
    assert collect_predictions() == concurrent_predictions


@pytest.mark.parametrize("loser", [GBTConfig(1, 1), GBTConfig(max_depth=99)])
def test_retrains_forest_when_it_is_best_candidate(matrix, workspace, loser):
    job = WeeklyTrainingJob(workspace, [loser, RandomForestConfig(3, 6)])
    job.prepare(matrix)
    job.train_and_retrain()
    assert workspace.latest_report("mitigated_model")["family"] == "forest"


def test_model_lifecycle_from_failed_validation_to_promotion_and_monitoring(
    spark, small_data, matrix, workspace, out_dir
):
    strict_job = WeeklyTrainingJob(
        workspace, [FAST_SETTINGS], PromotionRules(min_r2=1.0)
    )
    result_df = bias_mitigated_retraining(
        spark, small_data, out_dir, DateSplits(), [FAST_SETTINGS], strict_job.rules
    )
    rows_by_stage = group_rows(collect_dicts(result_df), "stage")
    issues_before, issues_after = (
        rows_by_stage[stage][0]["bias_issues"] for stage in ("baseline", "mitigated")
    )
    assert (
        workspace.latest_report("comparison")["bias_issues"]["reduction"]
        == issues_before - issues_after
    )
    for stage, rows in rows_by_stage.items():
        assert rows[0]["test_r2"] == pytest.approx(r2(rows))
        assert rows[0]["bias_issues"] == len(
            workspace.latest_report(f"{stage}_bias")["findings"]
        )
        assert not rows[0]["passed"]
    assert TreeModel.load(workspace, "mitigated").features == (
        *FEATURES,
        *BIAS_FEATURES,
    )
    assert workspace.latest_report("comparison")["rows"] == len(
        rows_by_stage["baseline"]
    )
    assert workspace.latest_report("validation")["failed_checks"] == ["r2"]
    assert not workspace.table("registry").exists()
    assert check_production_model(matrix, workspace).isEmpty()

    default_job = replace(strict_job, rules=PromotionRules())
    default_job.promote()
    assert default_job.register()
    registry_df = workspace.table("registry").read()
    assert collect_tuples(registry_df, "version", "reason", "status") == [
        (1, "first", "production")
    ]
    assert (
        workspace.latest_report("baseline")["model"]
        == registry_df.first().model_version
    )

    [latest_check] = production_model_check(spark, small_data, out_dir).collect()
    december_counts = (
        matrix.filter(f"year = {year} AND month = 12").count() for year in (2024, 2025)
    )
    assert (
        latest_check.baseline_month,
        latest_check.baseline_rows,
        latest_check.current_rows,
    ) == (12, *december_counts)
    assert latest_check.drift_share == len(
        latest_check.drifted_features.split(",")
    ) / len(FEATURES)

    # Retrain on data with different quantiles; this model is not promoted.
    strict_job.prepare(
        matrix.withColumn("rides_last_hour", F.col("rides_last_hour") + 1000)
    )
    strict_job.retrain()
    strict_job.promote()
    baseline_df = matrix.filter("year = 2024 AND month = 12")
    replayed_df = baseline_df.withColumn("ride_date", F.add_months("ride_date", 12))
    [no_drift_check] = check_production_model(replayed_df, workspace).collect()
    assert (
        no_drift_check.baseline_month,
        no_drift_check.drift_share,
        no_drift_check.decision,
    ) == (12, 0, "none")
    assert (no_drift_check.prediction_severity, no_drift_check.status) == (
        "none",
        "HEALTHY",
    )
    prediction_drift = workspace.latest_report("drift")["model"]
    assert (
        prediction_drift["mean_shift_pct"],
        prediction_drift["std_change_pct"],
    ) == pytest.approx((0, 0), abs=1e-9)
    zeroed_df = replayed_df.withColumns(dict.fromkeys(NUMERIC_FEATURES, F.lit(0)))
    [drift_check] = check_production_model(zeroed_df, workspace).collect()
    assert (drift_check.status, drift_check.decision) == ("CRITICAL", "retrain")
