WITH baselines AS (
    SELECT
        path,
        split_part(path, '/', 1) AS site,
        regexp_extract(path, '(\d+)\.pkl$', 1)::INT AS "version"
    FROM stored_files
    WHERE regexp_full_match(path, '[^/]+/baselines/baseline_v\d{1,9}\.pkl')
)
SELECT
    baselines.*,
    row_number() OVER (PARTITION BY site ORDER BY "version" DESC, baselines.path)::INT AS recency,
    if(recency <= 5, 'keep', 'remove') AS "action",
    metadata.path AS metadata_path
FROM baselines
LEFT JOIN stored_files AS metadata ON metadata.path = left(baselines.path, -4) || '_metadata.json'
