-- uses: monthly_comparisons
SELECT month_start, is_current, feature, cell
FROM monthly_comparisons UNPIVOT INCLUDE NULLS (cell FOR feature IN (
    temp_avg, prcp, rides_last_hour, rides_rolling_3h, duration_mean, distance_mean, member_ratio
))
