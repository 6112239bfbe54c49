-- uses: hourly_system_demand, weather_clean
SELECT
    ride_date,
    "hour",
    (isodow(ride_date) - 1)::INT AS day_of_week,
    month(ride_date)::INT AS "month",
    year(ride_date)::INT AS "year",
    day(ride_date)::INT AS "day",
    round(sin(2 * pi() * "hour" / 24), 9) AS hour_sin,
    round(cos(2 * pi() * "hour" / 24), 9) AS hour_cos,
    round(sin(2 * pi() * day_of_week / 7), 9) AS dow_sin,
    round(cos(2 * pi() * day_of_week / 7), 9) AS dow_cos,
    round(sin(2 * pi() * "month" / 12), 9) AS month_sin,
    round(cos(2 * pi() * "month" / 12), 9) AS month_cos,
    ("hour" BETWEEN 7 AND 9)::INT AS is_morning_rush,
    ("hour" BETWEEN 17 AND 19)::INT AS is_evening_rush,
    ("hour" >= 22 OR "hour" <= 5)::INT AS is_night,
    ("hour" BETWEEN 11 AND 14)::INT AS is_midday,
    (day_of_week >= 5)::INT AS is_weekend,
    is_weekend * is_night AS weekend_night,
    (1 - is_weekend) * is_morning_rush AS weekday_morning_rush,
    (1 - is_weekend) * is_evening_rush AS weekday_evening_rush,
    tmax,
    tmin,
    prcp,
    tmax - tmin AS temp_range,
    (tmax + tmin) / 2 AS temp_avg,
    (prcp > 0)::INT AS is_rainy,
    (prcp > 10)::INT AS is_heavy_rain,
    (temp_avg < 10)::INT AS is_cold,
    (temp_avg > 25)::INT AS is_hot,
    lag(ride_count, 1, 0) OVER in_time AS rides_last_hour,
    lag(ride_count, 24, 0) OVER in_time AS rides_same_hour_yesterday,
    lag(ride_count, 168, 0) OVER in_time AS rides_same_hour_last_week,
    coalesce(avg(ride_count) OVER (in_time ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0)
        AS rides_rolling_3h,
    coalesce(avg(ride_count) OVER (in_time ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING), 0)
        AS rides_rolling_24h,
    hourly_system_demand.* EXCLUDE (ride_date, "hour")
FROM hourly_system_demand JOIN weather_clean ON obs_date = ride_date
WHERE tmax IS NOT NULL AND tmin IS NOT NULL AND prcp IS NOT NULL
WINDOW in_time AS (ORDER BY ride_date, "hour")
