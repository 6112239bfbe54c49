WITH files AS (
    SELECT
        split_part(path, '/', 1) AS site,
        split_part(path, '/', -1) AS name,
        size_bytes,
        regexp_matches(path, '(^|/)(\.|(temp|tmp|__pycache__|dvc\.lock|dvc\.yaml)(/|$))')
            OR regexp_matches(name, '\.(dvc|pyc|pyo)$') AS is_excluded,
        name IN ('after_missing_data.pkl', 'raw_data.pkl')
            OR contains(name, 'after_duplicates.pkl')
            OR contains(name, '_metadata.json') AS has_priority,
        NOT is_excluded AND (has_priority OR size_bytes <= 500 * 1024 * 1024) AS is_selected
    FROM stored_files
)
SELECT
    site,
    count(*) FILTER (is_excluded) AS excluded_files,
    count(*) FILTER (NOT is_excluded AND NOT is_selected) AS skipped_files,
    count(*) FILTER (is_selected) AS selected_files,
    count(*) FILTER (is_selected AND has_priority) AS priority_files,
    count(*) FILTER (is_selected AND size_bytes > 50 * 1024 * 1024) AS large_files,
    sum(if(is_selected, size_bytes, 0))::BIGINT AS total_bytes
FROM files
GROUP BY site
