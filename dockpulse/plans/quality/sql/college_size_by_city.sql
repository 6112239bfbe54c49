SELECT
    city,
    count(*) AS colleges,
    count(*) FILTER (numstudent > -1 AND numstudent <= 0) AS size_zero,
    count(*) FILTER (numstudent > 0 AND numstudent <= 1000) AS size_small,
    count(*) FILTER (numstudent > 1000 AND numstudent <= 5000) AS size_medium,
    count(*) FILTER (numstudent > 5000 AND numstudent <= 10000) AS size_large,
    count(*) FILTER (numstudent > 10000 AND numstudent <= 50000) AS size_very_large
FROM colleges
WHERE city IS NOT NULL
GROUP BY city
ORDER BY count(*) DESC, city
LIMIT 8
