-- uses: stored_trips
WITH sizes AS (
    SELECT
        'all_columns' AS key_kind,
        'ride_id,rideable_type,start_time,stop_time,start_station_id,start_station_name,'
            || 'end_station_id,end_station_name,start_station_latitude,start_station_longitude,'
            || 'end_station_latitude,end_station_longitude,user_type,duration,bike_id,birth_year'
            AS key_columns,
        n
    FROM (SELECT * EXCLUDE (row_no), count(*) AS n FROM stored_trips GROUP BY ALL)
    UNION ALL
    SELECT 'ride_id', 'ride_id', count(*) FROM trips GROUP BY ride_id
    UNION ALL
    SELECT
        'auto',
        'ride_id,rideable_type,start_station_id,end_station_id,bike_id,start_time,stop_time',
        count(*)
    FROM trips
    GROUP BY
        ride_id, rideable_type, start_station_id, end_station_id, bike_id, start_time, stop_time
)
SELECT
    key_kind,
    key_columns,
    count(*) FILTER (n > 1) AS duplicate_groups,
    sum(if(n > 1, n, 0))::BIGINT AS duplicate_rows,
    sum(n - 1)::BIGINT AS extra_rows,
    avg(n) FILTER (n > 1) AS mean_group_size,
    max(n) FILTER (n > 1) AS max_group_size,
    100 * sum(if(n > 1, n, 0)) / sum(n) AS duplicate_pct
FROM sizes
GROUP BY key_kind, key_columns
