-- uses: first_rides
WITH uses AS (
    SELECT start_station_name AS name, 0 AS role, row_no FROM trips
    UNION ALL
    SELECT end_station_name, 1, row_no FROM trips
),
numbers AS (
    SELECT name, row_number() OVER (ORDER BY min((role, row_no))) AS number
    FROM uses
    WHERE name IS NOT NULL
    GROUP BY name
)
SELECT first_rides.* EXCLUDE (ride_minutes) REPLACE (
    starts.number AS start_station_id, ends.number AS end_station_id
)
FROM first_rides
JOIN numbers AS starts ON starts.name = start_station_name
JOIN numbers AS ends ON ends.name = end_station_name
