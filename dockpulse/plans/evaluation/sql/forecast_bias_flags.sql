-- uses: forecast_bias_slices
WITH dimensions AS (
    SELECT
        dimension,
        count(*) AS slices,
        first(slice ORDER BY mae DESC, slice) AS worst_slice,
        max(mae) - min(mae) AS mae_range,
        if(avg(mae) = 0, 0, stddev_samp(mae) / avg(mae)) AS mae_cv,
        dimension IN ('hour', 'day_of_week', 'month', 'year') AS temporal
    FROM forecast_bias_slices
    GROUP BY dimension
)
SELECT
    * EXCLUDE (temporal),
    coalesce(mae_cv > if(temporal, 0.3, 0.2), false) AS flagged,
    CASE WHEN flagged THEN if(temporal, 'High Variability', 'Performance Disparity') END AS issue,
    CASE WHEN flagged THEN if(mae_cv >= if(temporal, 0.5, 0.4), 'High', 'Medium') END AS severity,
    CASE
        WHEN NOT flagged THEN NULL
        WHEN temporal THEN 'temporal'
        WHEN dimension IN ('weather', 'demand') THEN dimension
        ELSE 'general'
    END AS advice
FROM dimensions
