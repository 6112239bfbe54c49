-- uses: first_rides
WITH last_word AS (
    SELECT station_id, forecast_time, arg_max(predicted_pickups, issued_at) AS predicted
    FROM station_forecasts
    WHERE isfinite(predicted_pickups)
    GROUP BY 1, 2
),
checked AS (
    SELECT station_id, count(row_no) AS actual, predicted - count(row_no) AS miss
    FROM last_word
    LEFT JOIN first_rides
        ON start_station_id = station_id AND date_trunc('hour', start_time) = forecast_time
    GROUP BY station_id, forecast_time, predicted
),
scores AS (
    SELECT
        station_id,
        count(*) AS n,
        avg(abs(miss)) AS mae,
        stddev_samp(abs(miss)) AS std_abs_error,
        avg(miss) AS bias,
        CASE
            WHEN n = 1 THEN 0
            WHEN min(actual) = max(actual) THEN if(mae = 0, 1, 0)
            ELSE 1 - avg(miss * miss) / var_pop(actual)
        END AS r2
    FROM checked
    GROUP BY station_id
)
SELECT
    *,
    row_number() OVER (ORDER BY round(mae, 9) DESC, station_id) AS worst_place,
    median(mae) OVER () AS median_mae,
    median(r2) OVER () AS median_r2
FROM scores
