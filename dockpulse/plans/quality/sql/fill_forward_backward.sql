-- uses: stored_trips
SELECT
    row_no,
    last_value(birth_year IGNORE NULLS) OVER (ORDER BY row_no) AS birth_year_forward,
    last_value(birth_year IGNORE NULLS) OVER (ORDER BY row_no DESC) AS birth_year_backward,
    last_value(end_station_name IGNORE NULLS) OVER (ORDER BY row_no) AS end_station_name_forward,
    last_value(end_station_name IGNORE NULLS) OVER (ORDER BY row_no DESC)
        AS end_station_name_backward
FROM stored_trips
