-- uses: demand_feature_matrix
WITH split AS (
    SELECT
        *,
        CASE
            WHEN ride_date < '2025-08-01' THEN 'train'
            WHEN ride_date < '2025-10-01' THEN 'validation'
            ELSE 'test'
        END AS split_name
    FROM demand_feature_matrix
    WHERE ride_date BETWEEN '2024-01-01' AND '2025-11-30'
),
thresholds AS (
    SELECT
        quantile_cont(rides_last_hour, 0.25) AS q25,
        quantile_cont(rides_last_hour, 0.75) AS q75,
        quantile_cont(ride_count, 0.9) AS q90
    FROM split
    WHERE split_name = 'train'
),
weighted AS (
    SELECT
        *,
        CASE WHEN split_name = 'train' THEN
            if("hour" = 17, 1.3, 1) * if("hour" = 16, 1.2, 1) * if(ride_count > q90, 1.2, 1)
            * if("hour" BETWEEN 16 AND 18 AND is_weekend = 0, 1.15, 1)
        END::DOUBLE AS emphasis
    FROM split, thresholds
)
SELECT
    ride_date,
    "hour",
    split_name,
    ("hour" = 8)::INT AS is_hour_8,
    ("hour" IN (17, 18))::INT AS is_hour_17_18,
    CASE WHEN "hour" IN (8, 17, 18) THEN 1 WHEN "hour" IN (7, 9, 16, 19) THEN 0.5 ELSE 0 END::DOUBLE
        AS rush_intensity,
    if(rides_last_hour > q75, 1, 0) AS high_demand_flag,
    if(rides_last_hour < q25, 1, 0) AS low_demand_flag,
    abs(rides_last_hour - rides_rolling_3h) AS demand_volatility,
    greatest(is_hour_8, is_hour_17_18, weekday_morning_rush, weekday_evening_rush)
        AS problem_period,
    CASE
        WHEN "hour" <= 6 THEN 0 WHEN "hour" <= 10 THEN 1 WHEN "hour" <= 14 THEN 2
        WHEN "hour" <= 18 THEN 3 ELSE 4
    END AS hour_group,
    emphasis / avg(emphasis) OVER () AS weight
FROM weighted
