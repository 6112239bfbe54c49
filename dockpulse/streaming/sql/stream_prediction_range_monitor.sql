-- uses: distinct_predictions
SELECT
    area_id,
    target_hour::DATE AS target_date,
    count(*) AS n,
    min(predicted) AS minimum,
    max(predicted) AS maximum,
    avg(predicted) AS mean,
    count(*) FILTER (predicted < 0) AS negatives,
    count(*) FILTER (predicted < 0 OR predicted > 500) AS out_of_range,
    CASE
        WHEN 10 * out_of_range >= n THEN 'critical'
        WHEN 20 * out_of_range >= n THEN 'warning'
        ELSE 'none'
    END AS severity
FROM distinct_predictions
WHERE predicted IS NOT NULL
GROUP BY 1, 2
