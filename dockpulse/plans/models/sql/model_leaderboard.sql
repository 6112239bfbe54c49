WITH runs AS (
    SELECT
        run_id, area_id, trained_on, model_type, test_r2, test_mae,
        if(isfinite(test_rmse), test_rmse, NULL) AS rmse,
        if(isfinite(test_mape), test_mape, NULL) AS mape
    FROM model_runs
    WHERE isfinite(test_r2) AND isfinite(test_mae)
)
SELECT
    run_id,
    area_id,
    trained_on,
    model_type,
    (row_number() OVER (training ORDER BY test_mae, run_id))::INT AS mae_place,
    row_number() OVER (training ORDER BY test_r2 DESC, run_id) = 1 AS is_best,
    if(max(test_mae) OVER training > 0, 1 - test_mae / max(test_mae) OVER training, 0) AS mae_score,
    if(max(rmse) OVER training > 0, 1 - rmse / max(rmse) OVER training, 0 * rmse) AS rmse_score,
    if(max(mape) OVER training > 0, 1 - mape / max(mape) OVER training, 0 * mape) AS mape_score
FROM runs
WINDOW training AS (PARTITION BY area_id, trained_on)
