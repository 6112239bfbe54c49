-- uses: stored_trips
WITH kept AS (
    SELECT 'all_columns' AS dedup_rule, first_row AS row_no
    FROM (SELECT * EXCLUDE (row_no), min(row_no) AS first_row FROM stored_trips GROUP BY ALL)
    UNION ALL
    SELECT 'keep_last', max(row_no) FROM trips GROUP BY ride_id
    UNION ALL
    SELECT 'keep_none', max(row_no) FROM trips GROUP BY ride_id HAVING count(*) = 1
)
SELECT dedup_rule, row_no, ride_id, stop_time
FROM kept JOIN trips USING (row_no)
