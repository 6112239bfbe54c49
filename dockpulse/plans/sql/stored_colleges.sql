-- The stored colleges with NaN as null.
SELECT * REPLACE (
    if(isfinite(latitude), latitude, NULL) AS latitude,
    if(isfinite(longitude), longitude, NULL) AS longitude,
    if(isfinite(x), x, NULL) AS x,
    if(isfinite(y), y, NULL) AS y,
    if(isfinite(cost), cost, NULL) AS cost,
    if(isfinite(numstudent), numstudent, NULL) AS numstudent,
    if(isfinite(numstudents13), numstudents13, NULL) AS numstudents13,
    if(isfinite(backuppowe), backuppowe, NULL) AS backuppowe
)
FROM colleges
