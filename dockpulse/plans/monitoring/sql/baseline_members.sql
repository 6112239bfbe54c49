-- uses: distinct_predictions
SELECT *
FROM (
    SELECT *, unnest([0, month(target_hour)])::INT AS baseline_month
    FROM distinct_predictions
    WHERE target_hour < '2025-10-01'
)
QUALIFY baseline_month = 0 OR count(*) OVER (PARTITION BY baseline_month) >= 500
