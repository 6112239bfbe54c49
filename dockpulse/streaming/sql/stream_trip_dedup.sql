SELECT row_no, ride_id, start_time, stop_time, start_station_id, end_station_id, user_type
FROM trips
QUALIFY ride_id IS NULL OR row_no = min(row_no) OVER (PARTITION BY ride_id)
