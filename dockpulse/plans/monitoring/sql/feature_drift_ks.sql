-- uses: monthly_measures
WITH cumulative AS (
    SELECT
        month_start,
        feature,
        count(cell) FILTER (NOT is_current) OVER test AS n_baseline,
        count(cell) FILTER (is_current) OVER test AS n_current,
        count(cell) FILTER (NOT is_current) OVER (test ORDER BY cell) AS baseline_below,
        count(cell) FILTER (is_current) OVER (test ORDER BY cell) AS current_below
    FROM monthly_measures
    WINDOW test AS (PARTITION BY month_start, feature)
),
gaps AS (
    SELECT
        month_start,
        feature,
        n_baseline,
        n_current,
        max(abs(baseline_below / nullif(n_baseline, 0) - current_below / nullif(n_current, 0)))
            AS statistic
    FROM cumulative
    GROUP BY ALL
),
tails AS (
    SELECT
        gaps.*,
        sum(
            if(k % 2 = 1, 2, -2)
            * exp(-2 * (k * statistic) ** 2 * n_baseline * n_current / (n_baseline + n_current))
        ) AS tail
    FROM gaps, range(1, 2001) AS terms (k)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (tail),
    if(statistic = 0, 1, round(tail, 6)) AS p_value,
    coalesce(p_value < 0.05, false) AS drifted
FROM tails
