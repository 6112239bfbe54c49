-- uses: latest_status
SELECT
    area_id,
    count(*) AS stations,
    count(polled_at) AS reporting,
    coalesce(sum(num_bikes_available), 0)::BIGINT AS total_bikes,
    coalesce(sum(num_docks_available), 0)::BIGINT AS total_docks,
    count(polled_at) FILTER (coalesce(num_bikes_available, 0) < 3) AS low_stations,
    count(polled_at) FILTER (coalesce(num_docks_available, 0) < 3) AS full_stations,
    if(total_docks = 0, 0, 100 * total_bikes / (total_bikes + total_docks)) AS utilization_pct
FROM stations LEFT JOIN latest_status USING (station_id)
GROUP BY area_id
