-- uses: stored_trips
SELECT *, (epoch_us(stop_time) - epoch_us(start_time)) / 6e7 AS ride_minutes
FROM stored_trips
WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL
    AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY row_no) = 1
