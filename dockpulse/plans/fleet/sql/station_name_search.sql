SELECT
    request_id,
    stations.station_id,
    name,
    row_number() OVER (PARTITION BY request_id ORDER BY name, stations.station_id)::INT AS place
FROM rider_requests JOIN stations USING (area_id)
WHERE kind = 'search' AND contains(lower(name), lower(search_text))
