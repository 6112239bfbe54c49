WITH found AS (
    SELECT
        split_part(path, '/', 1) AS site,
        dataset,
        modified_at,
        regexp_full_match(
            path,
            '[^/]*/raw/' || dataset || if(dataset = 'trips', '/trips_[^/]*\.parquet', '/[^/]*')
        ) AS is_raw,
        path = site || '/processed/' || dataset || '/after_duplicates.pkl' AS is_processed
    FROM stored_files, (VALUES ('trips'), ('weather'), ('colleges')) AS datasets (dataset)
)
SELECT
    site,
    dataset,
    count(*) FILTER (is_raw) AS raw_files,
    max(modified_at) FILTER (is_raw) AS raw_modified,
    max(modified_at) FILTER (is_processed) AS processed_modified,
    CASE
        WHEN raw_files = 0 THEN 'no_raw_data'
        WHEN processed_modified IS NULL THEN 'processed_missing'
        WHEN raw_modified > processed_modified THEN 'raw_updated'
        ELSE 'up_to_date'
    END AS reason,
    reason IN ('processed_missing', 'raw_updated') AS needs_cleaning
FROM found
GROUP BY site, dataset
