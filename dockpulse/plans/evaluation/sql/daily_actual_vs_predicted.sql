-- uses: scored_predictions
SELECT
    target_hour::DATE AS target_date,
    count(*) AS n,
    avg(actual) AS mean_actual,
    avg(predicted) AS mean_predicted
FROM scored_predictions
GROUP BY 1
