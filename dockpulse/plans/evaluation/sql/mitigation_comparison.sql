-- uses: scored_predictions
WITH scores AS (
    SELECT
        model,
        avg(abs(guess - actual)) AS mae,
        sqrt(avg((guess - actual) ** 2)) AS rmse,
        CASE WHEN min(actual) < max(actual) THEN 1 - rmse ** 2 / var_pop(actual) END AS r2,
        100 * avg(abs(guess - actual) / (actual + 1)) AS mape,
        max(abs(guess - actual)) AS max_error,
        median(abs(guess - actual)) AS median_error,
        quantile_cont(abs(guess - actual), 0.9) AS p90_error,
        quantile_cont(abs(guess - actual), 0.95) AS p95_error
    FROM (SELECT * FROM scored_predictions WHERE baseline_predicted IS NOT NULL)
        UNPIVOT (guess FOR model IN (baseline_predicted, predicted))
    GROUP BY model
)
SELECT
    metric,
    max(score) FILTER (model = 'baseline_predicted') AS baseline_value,
    max(score) FILTER (model = 'predicted') AS mitigated_value,
    if(metric = 'r2', -1, 1) * (baseline_value - mitigated_value) AS improvement,
    if(baseline_value = 0, 0, 100 * improvement / baseline_value) AS improvement_pct,
    CASE
        WHEN metric != 'r2' THEN NULL
        WHEN mitigated_value > 0.8 THEN 'EXCELLENT'
        WHEN mitigated_value > 0.7 THEN 'GOOD'
        WHEN mitigated_value > 0.6 THEN 'FAIR'
        ELSE 'NEEDS IMPROVEMENT'
    END AS grade
FROM scores UNPIVOT INCLUDE NULLS (score FOR metric IN (COLUMNS(* EXCLUDE (model))))
GROUP BY metric
