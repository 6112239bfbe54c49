WITH hourly AS (
    SELECT
        start_station_id AS station_id,
        date_trunc('hour', start_time) AS hour_start,
        count(*) AS departures,
        avg((epoch_us(stop_time) - epoch_us(start_time)) / 1e6) AS avg_seconds
    FROM trips
    WHERE start_time IS NOT NULL AND start_station_id IN (
        SELECT start_station_id FROM trips WHERE start_station_id IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
    )
    GROUP BY 1, 2
)
SELECT
    *,
    lag(departures, 1) OVER in_time AS lag_1,
    lag(departures, 2) OVER in_time AS lag_2,
    lag(departures, 3) OVER in_time AS lag_3,
    lag(departures, 24) OVER in_time AS lag_24,
    avg(departures) OVER (in_time ROWS 5 PRECEDING) AS rolling_6,
    avg(departures) OVER (in_time ROWS 23 PRECEDING) AS rolling_24,
    avg(departures) OVER (PARTITION BY station_id, hour(hour_start), isodow(hour_start))
        AS historical_avg,
    hour(hour_start)::INT AS "hour",
    (isodow(hour_start) - 1)::INT AS day_of_week,
    (day_of_week >= 5)::INT AS is_weekend,
    ("hour" IN (7, 8, 9, 17, 18, 19))::INT AS is_rush_hour,
    ("hour" <= 5)::INT AS is_night
FROM hourly
WINDOW in_time AS (PARTITION BY station_id ORDER BY hour_start)
QUALIFY row_number() OVER in_time > 24 AND avg_seconds IS NOT NULL
