-- uses: first_rides
SELECT
    if(isodow(hour_start) >= 6, 'weekend', 'weekday') AS day_type,
    hour(hour_start)::INT AS "hour",
    count(*) AS hours_seen,
    avg(n) AS mean_rides,
    median(n) AS median_rides,
    stddev_samp(n) AS std_rides,
    round_even(avg(n), 0)::BIGINT AS lookup_rides
FROM (
    SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS n
    FROM first_rides
    WHERE start_time IS NOT NULL
    GROUP BY 1
)
GROUP BY 1, 2
