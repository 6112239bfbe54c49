-- uses: first_rides
WITH departed AS (
    SELECT
        start_station_name AS station_name,
        date_trunc('hour', start_time) AS hour_start,
        count(*) AS departures,
        arg_min(start_station_latitude, row_no) AS first_latitude,
        arg_min(start_station_longitude, row_no) AS first_longitude,
        avg(if(user_type = 'member', 1, 0)) AS members
    FROM first_rides
    WHERE start_time IS NOT NULL
    GROUP BY 1, 2
),
arrived AS (
    SELECT
        end_station_name AS station_name,
        date_trunc('hour', stop_time) AS hour_start,
        count(*) AS arrivals
    FROM first_rides
    WHERE stop_time IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    station_name,
    hour_start,
    coalesce(departures, 0) AS pickups,
    coalesce(arrivals, 0) AS dropoffs,
    dropoffs - pickups AS net_flow,
    coalesce(first_latitude, 0) AS latitude,
    coalesce(first_longitude, 0) AS longitude,
    coalesce(members, 0) AS member_ratio
FROM departed FULL JOIN arrived USING (station_name, hour_start)
