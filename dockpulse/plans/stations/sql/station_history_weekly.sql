-- uses: trip_ends
SELECT
    station_id,
    date_trunc('week', happened_at - INTERVAL 1 DAY)::DATE + 1 AS week_start,
    count(*) FILTER (is_pickup) AS pickups,
    count(*) FILTER (NOT is_pickup) AS dropoffs,
    count(*) AS total
FROM trip_ends
WHERE happened_at BETWEEN anchor - INTERVAL 84 DAY AND anchor
GROUP BY 1, 2
