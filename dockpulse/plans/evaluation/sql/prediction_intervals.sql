-- uses: distinct_predictions
SELECT
    prediction_id,
    predicted,
    predicted - 1.96 * 0.1 * stddev_pop(predicted) OVER () AS lower_bound,
    predicted + 1.96 * 0.1 * stddev_pop(predicted) OVER () AS upper_bound,
    CASE
        WHEN predicted < 50 THEN 'low'
        WHEN predicted < 150 THEN 'moderate'
        WHEN predicted < 300 THEN 'high'
        ELSE 'very high'
    END AS demand_level,
    CASE WHEN predicted < 0 THEN 'negative' WHEN predicted > 1000 THEN 'high' END AS warning
FROM distinct_predictions
WHERE predicted IS NOT NULL
