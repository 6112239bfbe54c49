-- The stored trips with NaN as null.
SELECT * REPLACE (
    if(isfinite(start_station_latitude), start_station_latitude, NULL) AS start_station_latitude,
    if(isfinite(start_station_longitude), start_station_longitude, NULL) AS start_station_longitude,
    if(isfinite(end_station_latitude), end_station_latitude, NULL) AS end_station_latitude,
    if(isfinite(end_station_longitude), end_station_longitude, NULL) AS end_station_longitude,
    if(isfinite(duration), duration, NULL) AS duration,
    if(isfinite(birth_year), birth_year, NULL) AS birth_year
)
FROM trips
