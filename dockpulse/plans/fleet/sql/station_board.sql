-- uses: latest_status
SELECT
    station_id,
    area_id,
    name,
    coalesce(num_bikes_available, 0) AS bikes,
    coalesce(num_docks_available, 0) AS docks,
    coalesce(capacity, 0) AS capacity,
    CASE
        WHEN polled_at IS NULL THEN NULL
        WHEN bikes > 5 THEN 'available'
        WHEN bikes >= 1 THEN 'low'
        ELSE 'empty'
    END AS availability,
    CASE
        WHEN is_renting AND is_returning THEN 'Active'
        WHEN polled_at IS NULL THEN 'Unknown'
        ELSE 'Inactive'
    END AS state,
    row_number() OVER (PARTITION BY area_id ORDER BY bikes + docks DESC, station_id)::INT
        AS size_place,
    row_number() OVER (PARTITION BY area_id ORDER BY name, station_id)::INT AS name_place
FROM stations LEFT JOIN latest_status USING (station_id)
