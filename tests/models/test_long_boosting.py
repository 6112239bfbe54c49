"""Tests for gradient boosting jobs with models too large to run one Spark job per tree level."""

from datetime import datetime, timedelta

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from dockpulse.operators import trees
from dockpulse.operators.trees import GBTConfig, RandomForestConfig, TreeModel
from dockpulse.plans.demand.features import FEATURES
from dockpulse.plans.models import analysis, network, production
from dockpulse.plans.models.attribution import compute_permutation_importance
from dockpulse.plans.models.study import build_evaluation_context_from_log
from dockpulse.session import get_shuffle_partitions
from dockpulse.settings import DateSplits
from dockpulse.sources.tables import read_table
from tests.helpers import collect_dicts, spark_settings
from tests.statistics_by_hand import mae, r2

FAST_SETTINGS = GBTConfig(max_trees=3, max_depth=3)


@pytest.fixture(autouse=True)
def long_boosting(monkeypatch):
    monkeypatch.setattr(trees, "_FEW_ROUNDS", 0)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("ran a job per tree level")
    )


@pytest.fixture
def hours(spark, monkeypatch):
    """Replace the feature matrix with two years of synthetic hourly demand."""
    calendar_exprs = {
        "hour": "int(id % 24)",
        "month": "month(ride_date)",
        "year": "year(ride_date)",
    }
    feature_exprs = (f"{calendar_exprs.get(name, '0D')} AS {name}" for name in FEATURES)
    dates_df = spark.range(24 * 731).selectExpr(
        "id", "DATE '2024-01-01' + int(id div 24) ride_date"
    )
    features_df = dates_df.selectExpr(
        "ride_date", *feature_exprs, "50 + id % 24 * 4 + id % 5 AS ride_count"
    )
    for job in (analysis, network, production):
        monkeypatch.setattr(job, "demand_feature_matrix", lambda *_: features_df)
    return features_df


@pytest.fixture
def log_dir(make_data):
    """Write a synthetic prediction log covering about a year."""
    log_rows = [
        {
            "prediction_id": n,
            "target_hour": datetime(2025, 1, 1) + timedelta(hours=7 * n),
        }
        | {
            "rides_last_hour": n % 23 * 10,
            "temp_avg": n % 31,
            "actual": 20 + n % 23 * 9 + n % 3,
        }
        for n in range(1100)
    ]
    return make_data(prediction_log=log_rows)


def test_saved_model_reproduces_reported_r2(spark, hours, workspace, out_dir):
    result_df = network.demand_model_training(
        spark, "", out_dir, boosted=FAST_SETTINGS, forest=RandomForestConfig(1, 1)
    )
    best = result_df.filter("is_best").first()
    test_df = hours.filter("year = 2025 AND month IN (10, 11)").withColumn(
        "actual", hours.ride_count
    )
    predictions = collect_dicts(TreeModel.load(workspace, "best").predict(test_df))
    assert (best.model, best.test_r2) == ("boosted", pytest.approx(r2(predictions)))


def test_both_holdout_models_outperform_mean_baseline(spark, hours):
    holdouts = network.demand_holdout_models(spark, "", model=FAST_SETTINGS).collect()
    assert [row.test_rmse < row.mean_rmse / 4 for row in holdouts] == [True, True]


def test_sensitivity_report_ranks_predictive_feature_first(spark, hours):
    report_df = analysis.model_sensitivity_report(spark, "", contenders=[FAST_SETTINGS])
    top_features = report_df.filter("place = 1 AND section != 'stability'").collect()
    assert [(row.model, row.item) for row in top_features] == [("boosted", "hour")] * 3


def test_weighted_model_is_promoted_to_production(spark, hours):
    [result] = production.production_model_check(
        spark, "", contenders=[FAST_SETTINGS]
    ).collect()
    assert (result.current_rows, result.prediction_severity) == (31 * 24, "none")


def test_sensitivity_report_computes_each_feature_row_once(spark, hours, monkeypatch):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count_calls(rides):
        udf_calls.add(1)
        return rides

    features_df = hours.withColumn("ride_count", count_calls("ride_count"))
    monkeypatch.setattr(analysis, "demand_feature_matrix", lambda *_: features_df)
    analysis.model_sensitivity_report(spark, "", contenders=[FAST_SETTINGS])
    assert udf_calls.value == hours.filter("ride_date < DATE '2025-12-01'").count()


@pytest.fixture
def probed(log_dir, workspace):
    return build_evaluation_context_from_log(
        FAST_SETTINGS, log_dir, workspace, DateSplits()
    )


@pytest.fixture
def variants(probed, monkeypatch):
    """Capture the feature DataFrames scored by the model under evaluation."""
    original_predict = TreeModel.predict_from
    captured_dfs = []

    def predict_spy(model, df, inputs):
        captured_dfs.append(df.select(inputs))
        return original_predict(model, df, inputs)

    monkeypatch.setattr(TreeModel, "predict_from", predict_spy)
    return captured_dfs


def test_permuted_features_are_scored_across_all_partitions(spark, probed, variants):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        compute_permutation_importance(probed)
        assert variants[0].rdd.getNumPartitions() == get_shuffle_partitions(spark)
