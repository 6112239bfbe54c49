-- Both ends of every stored trip, beside the latest start time.
SELECT ends.*, (SELECT max(start_time) FROM trips) AS anchor
FROM (
    SELECT start_station_id AS station_id, start_time AS happened_at, true AS is_pickup FROM trips
    UNION ALL
    SELECT end_station_id, stop_time, false FROM trips
) AS ends
WHERE station_id IS NOT NULL
