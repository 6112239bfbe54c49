-- uses: monthly_comparisons
WITH sides AS (
    SELECT
        month_start,
        is_current,
        avg(predicted) AS mean,
        stddev_pop(predicted) AS std,
        avg(abs(predicted - actual)) AS mae,
        1 - avg((predicted - actual) ** 2)
            / nullif(var_pop(actual) FILTER (predicted IS NOT NULL), 0) AS r2
    FROM monthly_comparisons
    GROUP BY ALL
)
SELECT
    c.month_start,
    100 * abs(c.mean - b.mean) / if(b.mean = 0, 1, abs(b.mean)) AS mean_shift_pct,
    100 * abs(c.std - b.std) / if(b.std = 0, 1, b.std) AS std_change_pct,
    CASE
        WHEN mean_shift_pct >= 25 THEN 'major'
        WHEN mean_shift_pct >= 15 OR std_change_pct >= 20 THEN 'minor'
        ELSE 'none'
    END AS prediction_severity,
    b.mae AS baseline_mae,
    c.mae AS current_mae,
    b.r2 AS baseline_r2,
    c.r2 AS current_r2,
    coalesce(b.r2 - c.r2 >= 0.05 OR (b.mae > 0 AND c.mae >= 1.25 * b.mae), false) AS degraded
FROM sides AS c LEFT JOIN sides AS b ON b.month_start = c.month_start AND NOT b.is_current
WHERE c.is_current
