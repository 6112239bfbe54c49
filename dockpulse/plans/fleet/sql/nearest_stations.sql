-- uses: latest_status
WITH listed AS (
    SELECT 'map' AS list_name, 8 AS wanted, station_id, lat, lon FROM stations
    UNION ALL
    SELECT 'dropoff', 5, station_id, lat, lon
    FROM stations JOIN latest_status USING (station_id)
    WHERE num_docks_available > 0
),
measured AS (
    SELECT
        request_id,
        listed.*,
        2 * 3958.8 * asin(sqrt(
            sin(radians(listed.lat - rider.lat) / 2) ** 2
            + cos(radians(rider.lat)) * cos(radians(listed.lat))
            * sin(radians(listed.lon - rider.lon) / 2) ** 2
        )) AS distance_miles
    FROM rider_requests AS rider, listed
    WHERE kind = 'nearest' AND isfinite(rider.lat) AND isfinite(rider.lon)
)
SELECT
    request_id,
    list_name,
    row_number() OVER (PARTITION BY request_id, list_name ORDER BY distance_miles, station_id)::INT
        AS place,
    station_id,
    distance_miles
FROM measured
QUALIFY place <= wanted
