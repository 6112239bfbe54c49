-- uses: stored_trips
SELECT row_no, column_name, cell
FROM stored_trips UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    start_station_latitude, start_station_longitude, end_station_latitude, end_station_longitude,
    duration, birth_year
))
