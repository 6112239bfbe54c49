-- uses: baseline_members
WITH extents AS (
    SELECT
        baseline_month,
        count(*) AS baseline_rows,
        min(target_hour)::DATE AS first_date,
        max(target_hour)::DATE AS last_date,
        array_to_string(list_sort(list(DISTINCT year(target_hour))), ',') AS "years"
    FROM baseline_members
    GROUP BY baseline_month
),
described AS (
    SELECT
        baseline_month,
        feature,
        count(*) AS n,
        avg(cell) AS mean,
        if(feature = 'predicted', stddev_pop(cell), stddev_samp(cell)) AS std,
        min(cell) AS minimum,
        max(cell) AS maximum,
        quantile_cont(cell, 0.1) AS q10,
        quantile_cont(cell, 0.25) AS q25,
        quantile_cont(cell, 0.5) AS median,
        quantile_cont(cell, 0.75) AS q75,
        quantile_cont(cell, 0.9) AS q90
    FROM baseline_members UNPIVOT (cell FOR feature IN (
        temp_avg, prcp, rides_last_hour, rides_rolling_3h, duration_mean, distance_mean,
        member_ratio, actual, predicted
    ))
    GROUP BY baseline_month, feature
)
SELECT * FROM described JOIN extents USING (baseline_month)
