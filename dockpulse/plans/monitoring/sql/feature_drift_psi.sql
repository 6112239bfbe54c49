-- uses: monthly_measures
WITH tests AS (
    SELECT
        month_start,
        feature,
        count(cell) FILTER (NOT is_current) AS n_baseline,
        count(cell) FILTER (is_current) AS n_current,
        avg(cell) FILTER (NOT is_current) AS baseline_mean,
        avg(cell) FILTER (is_current) AS current_mean,
        min(cell) FILTER (NOT is_current) AS low,
        max(cell) FILTER (NOT is_current) AS high
    FROM monthly_measures
    GROUP BY ALL
),
binned AS (
    SELECT
        *,
        CASE
            WHEN cell = high THEN 9
            WHEN cell BETWEEN low AND high THEN floor(10 * (cell - low) / (high - low))
        END AS bin
    FROM monthly_measures JOIN tests USING (month_start, feature)
    WHERE n_baseline > 0 AND n_current >= 100
),
smoothed AS (
    SELECT
        month_start,
        feature,
        count(*) FILTER (bin = k AND NOT is_current) / n_baseline + 1e-10 AS b,
        count(*) FILTER (bin = k AND is_current) / n_current + 1e-10 AS c
    FROM binned, range(10) AS bins (k)
    GROUP BY month_start, feature, k, n_baseline, n_current
),
stability AS (
    SELECT month_start, feature, sum((q - p) * ln(q / p)) AS psi
    FROM (
        SELECT *, b / sum(b) OVER test AS p, c / sum(c) OVER test AS q
        FROM smoothed
        WINDOW test AS (PARTITION BY month_start, feature)
    )
    GROUP BY ALL
)
SELECT
    month_start,
    feature,
    n_baseline,
    n_current,
    psi,
    CASE
        WHEN psi IS NULL THEN NULL
        WHEN baseline_mean = 0 THEN 0
        ELSE 100 * abs(current_mean - baseline_mean) / abs(baseline_mean)
    END AS mean_shift_pct,
    CASE
        WHEN psi IS NULL THEN 'insufficient'
        WHEN psi > 0.25 THEN 'critical'
        WHEN psi > 0.1 THEN 'warning'
        WHEN mean_shift_pct > 25 THEN 'critical'
        WHEN mean_shift_pct > 15 THEN 'warning'
        ELSE 'none'
    END AS severity
FROM tests LEFT JOIN stability USING (month_start, feature)
