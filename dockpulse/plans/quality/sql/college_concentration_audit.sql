WITH cities AS (
    SELECT
        city,
        count(*) AS colleges,
        100 * count(*) / sum(count(*)) OVER () AS college_pct,
        coalesce(sum(enrolment), 0) AS students,
        sum(sum(enrolment)) OVER () AS all_students,
        count(*) FILTER (enrolment = 0) AS zero_students,
        count(*) FILTER (enrolment IS NULL) AS missing_students,
        avg(enrolment) FILTER (enrolment > 0) AS nonzero_mean,
        median(enrolment) FILTER (enrolment > 0) AS nonzero_median
    FROM (SELECT city, if(isfinite(numstudent), numstudent, NULL) AS enrolment FROM colleges)
    GROUP BY city
)
SELECT
    city,
    colleges,
    college_pct,
    CASE WHEN college_pct > 30 THEN 'dominant' WHEN college_pct > 20 THEN 'high' ELSE 'normal' END
        AS concentration,
    students,
    CASE WHEN all_students > 0 THEN 100 * students / all_students END AS student_pct,
    coalesce(student_pct > 40, false) AS student_dominant,
    row_number() OVER (ORDER BY students DESC, city NULLS LAST) AS student_place,
    zero_students,
    missing_students,
    nonzero_mean,
    nonzero_median
FROM cities
