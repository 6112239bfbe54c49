-- uses: first_rides
SELECT
    start_station_name AS station_name,
    count(*) AS rides,
    count(*) / sum(count(*)) OVER () AS "share",
    row_number() OVER (ORDER BY count(*) DESC, start_station_name) AS place
FROM first_rides
GROUP BY start_station_name
