SELECT
    start_station_id AS station_id,
    date_trunc('hour', start_time) AS hour_start,
    count(*) AS pickups,
    count(*) FILTER (user_type = 'member') AS member_pickups
FROM trips
WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY 1, 2
