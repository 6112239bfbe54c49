-- Each logged call once, with NaN as null.
SELECT DISTINCT * REPLACE (
    if(isfinite(temp_avg), temp_avg, NULL) AS temp_avg,
    if(isfinite(prcp), prcp, NULL) AS prcp,
    if(isfinite(rides_last_hour), rides_last_hour, NULL) AS rides_last_hour,
    if(isfinite(rides_rolling_3h), rides_rolling_3h, NULL) AS rides_rolling_3h,
    if(isfinite(duration_mean), duration_mean, NULL) AS duration_mean,
    if(isfinite(distance_mean), distance_mean, NULL) AS distance_mean,
    if(isfinite(member_ratio), member_ratio, NULL) AS member_ratio,
    if(isfinite(predicted), predicted, NULL) AS predicted,
    if(isfinite(baseline_predicted), baseline_predicted, NULL) AS baseline_predicted,
    if(isfinite(actual), actual, NULL) AS actual
)
FROM prediction_log
