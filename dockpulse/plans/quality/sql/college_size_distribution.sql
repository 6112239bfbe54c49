-- uses: stored_colleges
SELECT
    size_class,
    count(objectid) AS colleges,
    100 * count(objectid) / (SELECT nullif(count(*), 0) FROM stored_colleges) AS college_pct
FROM (
    VALUES
        ('zero', -1, 0),
        ('small', 0, 1000),
        ('medium', 1000, 5000),
        ('large', 5000, 10000),
        ('very_large', 10000, 50000)
) AS classes (size_class, above, up_to)
LEFT JOIN stored_colleges ON numstudent > above AND numstudent <= up_to
GROUP BY size_class
