-- uses: stored_colleges
SELECT
    objectid, ref_id, id1, schoolid, name, address, city,
    coalesce(latitude, median(latitude) OVER ()) AS latitude,
    coalesce(longitude, median(longitude) OVER ()) AS longitude,
    coalesce(x, median(x) OVER ()) AS x,
    coalesce(y, median(y) OVER ()) AS y,
    coalesce(cost, median(cost) OVER ()) AS cost,
    coalesce(numstudent, median(numstudent) OVER ()) AS numstudent,
    coalesce(numstudents13, median(numstudents13) OVER ()) AS numstudents13,
    coalesce(backuppowe, median(backuppowe) OVER ()) AS backuppowe
FROM stored_colleges
QUALIFY objectid = min(objectid) OVER (PARTITION BY ref_id, id1, schoolid, name, address)
