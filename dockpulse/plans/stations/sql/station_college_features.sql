-- uses: colleges_clean, stored_colleges, first_rides
WITH located AS (
    SELECT * FROM colleges_clean
    WHERE objectid IN (
        SELECT objectid FROM stored_colleges WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    )
),
measured AS (
    SELECT
        station_id,
        objectid,
        numstudent,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(latitude - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ** 2
        ))) AS km
    FROM stations, located
),
around AS (
    SELECT
        station_id,
        first(objectid ORDER BY km, objectid) AS nearest_objectid,
        min(km) AS nearest_km,
        count(*) FILTER (km <= 1) AS near,
        sum(numstudent) FILTER (km <= 1) AS students
    FROM measured
    GROUP BY station_id
)
SELECT
    station_id,
    nearest_objectid,
    nearest_km,
    coalesce(near, 0) AS colleges_near,
    colleges_near > 0 AS near_any_college,
    coalesce(students, 0) AS students_near,
    students_near / pi() AS student_density,
    (SELECT count(*) FROM first_rides WHERE start_station_id = stations.station_id) AS rides
FROM stations LEFT JOIN around USING (station_id)
