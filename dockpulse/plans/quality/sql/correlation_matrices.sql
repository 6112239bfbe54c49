-- uses: trip_numbers, colleges_clean, weather_clean
WITH cells AS (
    SELECT 'trips' AS dataset, row_no AS id, column_name, cell FROM trip_numbers
    WHERE cell IS NOT NULL
    UNION ALL
    SELECT 'colleges', objectid, column_name, cell
    FROM colleges_clean UNPIVOT (cell FOR column_name IN (
        latitude, longitude, x, y, cost, numstudent, numstudents13, backuppowe
    ))
    UNION ALL
    SELECT 'weather', obs_date - DATE '1970-01-01', column_name, cell
    FROM weather_clean UNPIVOT (cell FOR column_name IN (tmax, tmin, prcp))
)
SELECT
    dataset,
    a.column_name AS column_a,
    b.column_name AS column_b,
    count(*) AS n,
    corr(a.cell, b.cell) AS correlation
FROM cells AS a JOIN cells AS b USING (dataset, id)
GROUP BY dataset, column_a, column_b
HAVING min(a.cell) < max(a.cell) AND min(b.cell) < max(b.cell)
