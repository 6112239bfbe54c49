from datetime import date, datetime
from math import log, sqrt

from dockpulse.plans.evaluation import errors
from dockpulse.plans.evaluation.bias import forecast_bias_slices, worst_forecast_slices
from dockpulse.plans.evaluation.station_forecasts import station_forecast_accuracy
from dockpulse.plans.models.registry import model_leaderboard
from dockpulse.plans.monitoring import monthly
from dockpulse.plans.monitoring.reports import drift_report_history
from tests.worked.rows import MONDAY, at, make_predictions, add_row_ids, pickups, table

OCTOBER = datetime(2025, 10, 1)
NOVEMBER = datetime(2025, 11, 1)
# The errors (predicted - actual) are +1, -3, 0 and -4.
SCORED_PREDICTIONS = make_predictions(
    "target_hour actual predicted is_rainy is_cold",
    (at(8), 1.0, 2.0, 1, 1),
    (at(8), 9.0, 6.0, 1, 0),
    (at(9), 5.0, 5.0, 0, 1),
    (at(34), 3.0, -1.0, None, None),
    (at(34), None, 8.0, 0, 0),
)


def test_bias_slice_metrics_and_worst_slice_ranking(run, expect):
    slices = run(
        forecast_bias_slices, prediction_log=SCORED_PREDICTIONS + SCORED_PREDICTIONS[:1]
    )
    expect(
        slices.filter("dimension = 'weather' OR slice = 'q2'"),
        "slice n mae rmse r2 mape bias std_residual",
        ("cold", 1, 0.0, 0.0, None, 0.0, 0.0, 0.0),
        ("mild", 1, 4.0, 4.0, None, 100.0, -4.0, 0.0),
        ("q2", 1, 4.0, 4.0, None, 100.0, -4.0, 0.0),
        ("rainy", 2, 2.0, sqrt(5), 1 - 10 / 32, 40.0, -1.0, 2.0),
    )
    worst_slices = run(worst_forecast_slices).filter("dimension = 'hour' AND place < 3")
    expect(
        worst_slices,
        "place slice mae direction",
        (1, "10", 4.0, "under"),
        (2, "8", 2.0, "under"),
    )


def test_prediction_error_reports(run, expect):
    extremes = run(
        errors.best_worst_predictions, prediction_log=SCORED_PREDICTIONS
    ).filter("place = 1")
    expect(
        extremes, "side prediction_id abs_error", ("best", 3, 0.0), ("worst", 4, 4.0)
    )
    expected_daily = (date(2025, 6, 2), 3, 5.0, 13 / 3), (
        date(2025, 6, 3),
        1,
        3.0,
        -1.0,
    )
    expect(
        run(errors.daily_actual_vs_predicted),
        "target_date n mean_actual mean_predicted",
        *expected_daily
    )
    expected_bins = (0, -1.0, 1), (10, 0.0, 1), (40, 3.0, 1), (49, 3.9, 1)
    expect(
        run(errors.residual_histogram).filter("n > 0"), "bin bin_low n", *expected_bins
    )
    negative_predictions = run(errors.prediction_intervals).filter(
        "warning = 'negative'"
    )
    expect(
        negative_predictions,
        "prediction_id upper_bound demand_level",
        (4, 0.196 * sqrt(10) - 1, "low"),
    )


def test_time_series_fold_scores(run, expect):
    predictions = make_predictions(
        "target_hour actual predicted", *((at(-n), 0.0, float(n)) for n in range(7))
    )
    result = run(errors.time_series_fold_scores, prediction_log=predictions)
    expected = ((fold, fold + 1, 5.0 - fold, None, 2.0) for fold in range(1, 6))
    expect(result, "fold train_rows mae r2 mean_mae", *expected)


def test_station_forecast_accuracy(run, expect):
    forecasts = table(
        "station_id issued_at forecast_time predicted_pickups",
        ("a", at(-2), at(0), 50.0),
        ("a", at(-1), at(0), 3.0),
        ("a", at(-2), at(1), 1.0),
        ("a", at(-1), at(1), None),
        ("z", at(-1), at(0), 6.0),
    )
    result = run(
        station_forecast_accuracy, trips=pickups([2, 4]), station_forecasts=forecasts
    )
    expected = ("a", 2, 2.0, -1.0, -4.0, 2, 4.0), ("z", 1, 6.0, 6.0, 0.0, 1, 4.0)
    expect(result, "station_id n mae bias r2 worst_place median_mae", *expected)


def test_model_leaderboard(run, expect):
    scores = (0.9, 20.0, None), (0.9, 5.0, 8.0), (None, 1.0, 1.0)
    runs = table(
        "test_r2 test_mae test_rmse", *scores, area_id=1, trained_on=date(2025, 1, 1)
    )
    result = run(model_leaderboard, model_runs=add_row_ids("run_id", runs))
    expected = (1, 2, True, 0.0, None), (2, 1, False, 0.75, 0.0)
    expect(result, "run_id mae_place is_best mae_score rmse_score", *expected)


def test_feature_drift(run, expect):
    baseline = [(MONDAY, 0.0), (MONDAY, 10.0)] * 50
    current = (
        [(OCTOBER, 0.0)] * 25
        + [(OCTOBER, 10.0)] * 75
        + [(NOVEMBER, 0.0), (NOVEMBER, 10.0)]
    )
    predictions = make_predictions("target_hour prcp", *baseline, *current)
    psi = run(monthly.feature_drift_psi, prediction_log=predictions)
    expected = (2, None, None, "insufficient"), (100, log(3) / 4, 50.0, "critical")
    expect(
        psi.filter("feature = 'prcp'"),
        "n_current psi mean_shift_pct severity",
        *expected
    )
    # The Kolmogorov tail probability at 0.25 * sqrt(50) is approximately 2 * exp(-6.25).
    ks = run(monthly.feature_drift_ks).filter("feature = 'prcp'")
    expect(ks, "statistic p_value drifted", (0.0, 1.0, False), (0.25, 0.003861, True))


def test_prediction_drift(run, expect):
    rows = (
        (MONDAY, 7.0, 8.0),
        (MONDAY, 13.0, 12.0),
        (OCTOBER, 7.0, 9.0),
        (OCTOBER, 13.0, 15.0),
    )
    predictions = make_predictions("target_hour actual predicted", *rows)
    shift = run(monthly.area_prediction_shift, prediction_log=predictions)
    expect(shift, "mean_shift_pct std_shift_pct severity", (20.0, 50.0, "warning"))
    columns = (
        "prediction_severity baseline_mae current_mae baseline_r2 current_r2 degraded"
    )
    expect(
        run(monthly.prediction_performance_drift),
        columns,
        ("minor", 1, 2, 8 / 9, 5 / 9, True),
    )


def test_drift_report_history(run, expect):
    # The truncated JSON body is synthetic.
    bodies = ['{"overall_status": "WARNING", "alerts": ["a", "b"]}', '{"overall', "{}"]
    reports = table(
        "body", *zip(bodies), feed="drift_report", area_id=1, fetched_at=MONDAY
    )
    result = run(
        drift_report_history, feed_documents=add_row_ids("document_id", reports)
    )
    expect(
        result,
        "recency status alert_count drift_share",
        (1, None, 0, 0),
        (3, "WARNING", 2, 0),
    )
