-- uses: stored_colleges
WITH enrolments AS (
    SELECT column_name, if(students > 0, students, NULL) AS cell
    FROM stored_colleges
        UNPIVOT INCLUDE NULLS (students FOR column_name IN (numstudent, numstudents13))
)
SELECT
    column_name,
    count(cell) AS n,
    avg(cell) AS mean,
    stddev_samp(cell) AS std,
    min(cell) AS minimum,
    quantile_cont(cell, 0.25) AS p25,
    quantile_cont(cell, 0.5) AS p50,
    quantile_cont(cell, 0.75) AS p75,
    max(cell) AS maximum
FROM enrolments
GROUP BY column_name
