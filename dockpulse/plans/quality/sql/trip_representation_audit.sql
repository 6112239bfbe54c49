SELECT
    dimension,
    slice,
    count(*) AS rides,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS "percent",
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, slice)::INT AS place
FROM (
    SELECT
        user_type,
        month(start_time)::VARCHAR AS "month",
        hour(start_time)::VARCHAR AS "hour",
        start_station_name AS start_station
    FROM trips
) UNPIVOT (slice FOR dimension IN (COLUMNS(*)))
GROUP BY dimension, slice
QUALIFY dimension != 'start_station' OR place <= 10
