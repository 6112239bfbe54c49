-- uses: latest_status
SELECT
    *,
    coalesce(num_bikes_available, 0) < 3 AS is_low,
    coalesce(num_docks_available, 0) < 3 AS is_full
FROM latest_status
