-- uses: distinct_predictions
-- For each month since training: its own calls, and all calls of the training period.
SELECT month_start, target_hour >= '2025-10-01' AS is_current, calls.*
FROM (
    SELECT DISTINCT date_trunc('month', target_hour)::DATE AS month_start
    FROM distinct_predictions
    WHERE target_hour >= '2025-10-01'
)
JOIN distinct_predictions AS calls
    ON target_hour < '2025-10-01' OR date_trunc('month', target_hour) = month_start
