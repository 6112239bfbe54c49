SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value)::INT AS place,
    column_value,
    count(*) AS frequency
FROM trips UNPIVOT (column_value FOR column_name IN (
    ride_id, rideable_type, start_station_id, start_station_name, end_station_id, end_station_name,
    user_type, bike_id
))
GROUP BY column_name, column_value
QUALIFY place <= 10
