-- uses: stored_trips
SELECT
    row_no,
    coalesce(start_station_name, (
        SELECT start_station_name FROM trips GROUP BY 1
        ORDER BY count(start_station_name) DESC, 1 LIMIT 1
    )) AS start_station_name,
    coalesce(end_station_name, (
        SELECT end_station_name FROM trips GROUP BY 1
        ORDER BY count(end_station_name) DESC, 1 LIMIT 1
    )) AS end_station_name,
    coalesce(user_type, (
        SELECT user_type FROM trips GROUP BY 1 ORDER BY count(user_type) DESC, 1 LIMIT 1
    )) AS user_type,
    coalesce(duration, median(duration) OVER ()) AS duration,
    coalesce(start_station_latitude, avg(start_station_latitude) OVER ()) AS start_station_latitude,
    coalesce(start_station_longitude, avg(start_station_longitude) OVER ())
        AS start_station_longitude,
    coalesce(end_station_latitude, min(end_station_latitude) OVER ()) AS end_station_latitude,
    coalesce(end_station_longitude, max(end_station_longitude) OVER ()) AS end_station_longitude,
    coalesce(birth_year, 0) AS birth_year_zero,
    coalesce(birth_year, sum(birth_year) OVER (), 0) AS birth_year_sum,
    coalesce(birth_year, stddev_samp(birth_year) OVER ()) AS birth_year_std,
    coalesce(birth_year, var_samp(birth_year) OVER ()) AS birth_year_var
FROM stored_trips
