-- uses: first_rides
WITH timed AS (
    SELECT
        date_trunc('hour', start_time) AS hour_start,
        ride_minutes,
        2 * 6371 * asin(sqrt(
            sin(radians(end_station_latitude - start_station_latitude) / 2) ** 2
            + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
            * sin(radians(end_station_longitude - start_station_longitude) / 2) ** 2
        )) AS km,
        if(user_type = 'member', 1, 0) AS is_member
    FROM first_rides
    WHERE ride_minutes > 0 AND ride_minutes < 1440
),
calendar AS (
    SELECT unnest(range(
        min(hour_start)::DATE::TIMESTAMP, (max(hour_start)::DATE + 1)::TIMESTAMP, INTERVAL 1 HOUR
    )) AS hour_start
    FROM timed
)
SELECT
    hour_start::DATE AS ride_date,
    hour(hour_start)::INT AS "hour",
    count(ride_minutes) AS ride_count,
    coalesce(avg(ride_minutes), 0) AS duration_mean,
    coalesce(stddev_samp(ride_minutes), 0) AS duration_std,
    coalesce(median(ride_minutes), 0) AS duration_median,
    if(ride_count = 0, 0, avg(km)) AS distance_mean,
    coalesce(stddev_samp(km), 0) AS distance_std,
    if(ride_count = 0, 0, median(km)) AS distance_median,
    coalesce(avg(is_member), 0) AS member_ratio
FROM calendar LEFT JOIN timed USING (hour_start)
GROUP BY hour_start
