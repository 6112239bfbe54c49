SELECT *
FROM station_status
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY polled_at DESC) = 1
