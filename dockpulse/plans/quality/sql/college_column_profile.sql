-- uses: stored_colleges
SELECT
    column_name,
    count(*) - count(cell) AS missing,
    100 * (count(*) - count(cell)) / count(*) AS missing_pct,
    count(DISTINCT cell) AS distinct_values
FROM (SELECT COLUMNS(* EXCLUDE (objectid))::VARCHAR FROM stored_colleges)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
