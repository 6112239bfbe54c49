-- uses: scored_predictions
WITH labelled AS (
    SELECT
        actual,
        predicted,
        miss,
        if(is_weekend = 1, 'weekend', 'weekday') AS day_type,
        [
            ['hour', hour(target_hour)::VARCHAR],
            ['day_of_week', (isodow(target_hour) - 1)::VARCHAR],
            ['month', month(target_hour)::VARCHAR],
            ['year', year(target_hour)::VARCHAR],
            ['period', day_period],
            ['weather', CASE
                WHEN is_heavy_rain = 1 THEN 'heavy_rain' WHEN is_rainy = 1 THEN 'rainy'
                WHEN is_hot = 1 THEN 'hot' WHEN is_cold = 1 THEN 'cold' ELSE 'mild' END],
            ['day_type', day_type],
            ['demand', CASE
                WHEN actual <= edges[1] THEN 'q1' WHEN actual <= edges[2] THEN 'q2'
                WHEN actual <= edges[3] THEN 'q3' ELSE 'q4' END],
            ['interaction', if(day_type = 'weekend' AND is_rainy = 1, 'weekend+rainy', NULL)],
            ['interaction', if(day_type = 'weekend' AND is_night = 1, 'weekend+night', NULL)],
            ['interaction', if(is_cold = 1 AND is_rainy = 1, 'cold+rainy', NULL)],
            ['interaction',
                if(day_type = 'weekday' AND is_morning_rush = 1, 'weekday+morning_rush', NULL)],
            ['interaction',
                if(day_type = 'weekday' AND is_evening_rush = 1, 'weekday+evening_rush', NULL)]
        ] AS memberships
    FROM scored_predictions,
        (SELECT quantile_cont(actual, [0.25, 0.5, 0.75]) AS edges FROM scored_predictions)
)
SELECT
    membership[1] AS dimension,
    membership[2] AS slice,
    count(*) AS n,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    CASE
        WHEN n = 1 THEN NULL
        WHEN min(actual) = max(actual) THEN if(mae = 0, 1, 0)
        ELSE 1 - avg(miss * miss) / var_pop(actual)
    END AS r2,
    100 * avg(abs(miss) / (actual + 1)) AS mape,
    avg(actual) AS mean_actual,
    avg(predicted) AS mean_predicted,
    avg(miss) AS bias,
    stddev_pop(miss) AS std_residual
FROM (SELECT *, unnest(memberships) AS membership FROM labelled)
WHERE membership[2] IS NOT NULL
GROUP BY 1, 2
HAVING dimension != 'interaction' OR n > 10
