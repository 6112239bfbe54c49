-- uses: scored_predictions
WITH extent AS (
    SELECT
        if(min(miss) = max(miss), 0.5, 0) AS padding,
        min(-miss) - padding AS low,
        (max(-miss) + padding - low) / 50 AS width
    FROM scored_predictions
    HAVING count(*) > 0
),
counts AS (
    SELECT least(floor((-miss - low) / width), 49)::INT AS bin, count(*) AS members
    FROM scored_predictions, extent
    GROUP BY 1
)
SELECT bin, low + bin * width AS bin_low, bin_low + width AS bin_high, coalesce(members, 0) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM extent) LEFT JOIN counts USING (bin)
