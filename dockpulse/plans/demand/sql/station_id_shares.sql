-- uses: first_rides
SELECT
    start_station_id AS station_id,
    count(*) AS rides,
    count(*) / (SELECT count(*) FROM first_rides) AS "share",
    row_number() OVER (ORDER BY count(*) DESC, start_station_id) AS place
FROM first_rides
WHERE start_station_id IS NOT NULL
GROUP BY start_station_id
