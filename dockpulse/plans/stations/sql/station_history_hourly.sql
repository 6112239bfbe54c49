-- uses: trip_ends
WITH grid AS (
    SELECT station_id, date_trunc('hour', anchor) - to_hours(unnest(range(169))) AS hour_start
    FROM (SELECT DISTINCT station_id, anchor FROM trip_ends WHERE anchor IS NOT NULL)
),
recent AS (
    SELECT station_id, date_trunc('hour', happened_at) AS hour_start, is_pickup
    FROM trip_ends
    WHERE happened_at BETWEEN anchor - INTERVAL 7 DAY AND anchor
)
SELECT
    station_id,
    hour_start,
    count(*) FILTER (is_pickup) AS pickups,
    count(*) FILTER (NOT is_pickup) AS dropoffs,
    count(is_pickup) AS total
FROM grid LEFT JOIN recent USING (station_id, hour_start)
GROUP BY station_id, hour_start
