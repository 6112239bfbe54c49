-- uses: monthly_comparisons
WITH sides AS (
    SELECT
        area_id,
        month_start,
        is_current,
        count(*) AS n,
        avg(predicted) AS mean,
        stddev_pop(predicted) AS std
    FROM monthly_comparisons
    WHERE predicted IS NOT NULL
    GROUP BY ALL
)
SELECT
    c.area_id,
    c.month_start,
    coalesce(b.n, 0) AS n_baseline,
    c.n AS n_current,
    if(b.mean = 0, 0, 100 * abs(c.mean - b.mean) / abs(b.mean)) AS mean_shift_pct,
    if(b.std = 0, 0, 100 * abs(c.std - b.std) / b.std) AS std_shift_pct,
    CASE
        WHEN b.n IS NULL THEN 'no_baseline'
        WHEN mean_shift_pct > 25 THEN 'critical'
        WHEN mean_shift_pct > 15 THEN 'warning'
        WHEN std_shift_pct > 35 THEN 'critical'
        WHEN std_shift_pct > 20 THEN 'warning'
        ELSE 'none'
    END AS severity
FROM sides AS c
LEFT JOIN sides AS b ON b.area_id = c.area_id AND b.month_start = c.month_start AND NOT b.is_current
WHERE c.is_current
