-- uses: trip_ends
WITH grid AS (
    SELECT station_id, anchor::DATE - unnest(range(31))::INT AS ride_date
    FROM (SELECT DISTINCT station_id, anchor FROM trip_ends WHERE anchor IS NOT NULL)
),
recent AS (
    SELECT station_id, happened_at::DATE AS ride_date, is_pickup
    FROM trip_ends
    WHERE happened_at BETWEEN anchor - INTERVAL 30 DAY AND anchor
)
SELECT
    station_id,
    ride_date,
    count(*) FILTER (is_pickup) AS pickups,
    count(*) FILTER (NOT is_pickup) AS dropoffs,
    count(is_pickup) AS total
FROM grid LEFT JOIN recent USING (station_id, ride_date)
GROUP BY station_id, ride_date
