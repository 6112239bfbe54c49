-- uses: first_rides
WITH routes AS (
    SELECT start_station_name AS origin, end_station_name AS destination, count(*) AS rides
    FROM first_rides
    GROUP BY ALL
)
SELECT
    there.origin AS start_station_name,
    there.destination AS end_station_name,
    there.rides,
    there.rides / sum(there.rides) OVER () AS "share",
    coalesce(back.rides, 0) AS return_rides,
    row_number() OVER (ORDER BY there.rides DESC, there.origin, there.destination) AS place,
    row_number() OVER (PARTITION BY there.origin ORDER BY there.rides DESC, there.destination)
        AS start_place
FROM routes AS there
LEFT JOIN routes AS back ON back.origin = there.destination AND back.destination = there.origin
