-- uses: station_hour_flows
SELECT
    *,
    hour(hour_start)::INT AS "hour",
    (isodow(hour_start) - 1)::INT AS day_of_week,
    month(hour_start)::INT AS "month",
    dayofyear(hour_start)::INT AS day_of_year,
    weekofyear(hour_start)::INT AS week_of_year,
    (day_of_week >= 5)::INT AS is_weekend,
    ("hour" BETWEEN 7 AND 9)::INT AS is_rush_hour_morning,
    ("hour" BETWEEN 17 AND 19)::INT AS is_rush_hour_evening,
    ("hour" BETWEEN 9 AND 17)::INT AS is_business_hours,
    ("hour" >= 22 OR "hour" <= 5)::INT AS is_night,
    round(sin(2 * pi() * "hour" / 24), 9) AS hour_sin,
    round(cos(2 * pi() * "hour" / 24), 9) AS hour_cos,
    round(sin(2 * pi() * day_of_week / 7), 9) AS dow_sin,
    round(cos(2 * pi() * day_of_week / 7), 9) AS dow_cos,
    lag(pickups, 1) OVER in_time AS pickups_lag_1,
    lag(pickups, 24) OVER in_time AS pickups_lag_24,
    lag(pickups, 168) OVER in_time AS pickups_lag_168,
    lag(dropoffs, 1) OVER in_time AS dropoffs_lag_1,
    lag(dropoffs, 24) OVER in_time AS dropoffs_lag_24,
    lag(dropoffs, 168) OVER in_time AS dropoffs_lag_168,
    avg(pickups) OVER (in_time ROWS 23 PRECEDING) AS pickups_rolling_24,
    avg(pickups) OVER (in_time ROWS 167 PRECEDING) AS pickups_rolling_168,
    avg(pickups) OVER station AS pickups_mean,
    stddev_samp(pickups) OVER station AS pickups_std,
    avg(dropoffs) OVER (in_time ROWS 23 PRECEDING) AS dropoffs_rolling_24,
    avg(dropoffs) OVER (in_time ROWS 167 PRECEDING) AS dropoffs_rolling_168,
    avg(dropoffs) OVER station AS dropoffs_mean,
    stddev_samp(dropoffs) OVER station AS dropoffs_std,
    max(pickups) OVER station AS pickups_max,
    max(dropoffs) OVER station AS dropoffs_max
FROM station_hour_flows
WINDOW
    station AS (PARTITION BY station_name),
    in_time AS (PARTITION BY station_name ORDER BY hour_start)
QUALIFY row_number() OVER in_time > 168
    AND (sum(pickups) OVER station > 10 OR sum(dropoffs) OVER station > 10)
