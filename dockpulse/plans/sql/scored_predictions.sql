-- uses: distinct_predictions
SELECT
    *,
    predicted - actual AS miss,
    CASE
        WHEN is_midday = 1 THEN 'midday'
        WHEN is_night = 1 THEN 'night'
        WHEN is_evening_rush = 1 THEN 'evening_rush'
        WHEN is_morning_rush = 1 THEN 'morning_rush'
        ELSE 'off_peak'
    END AS day_period
FROM distinct_predictions
WHERE actual IS NOT NULL AND predicted IS NOT NULL
