-- uses: station_hour_flows
WITH histories AS (
    SELECT
        station_name,
        latest + INTERVAL 1 HOUR AS target_hour,
        count(*) AS history_rows,
        list(pickups ORDER BY hour_start DESC) AS p,
        list(dropoffs ORDER BY hour_start DESC) AS d
    FROM station_hour_flows,
        (SELECT max(hour_start) AS latest FROM station_hour_flows WHERE pickups > 0)
    WHERE hour_start <= latest
    GROUP BY station_name, latest
)
SELECT
    station_name,
    target_hour,
    history_rows,
    p[1] AS pickups_lag_1,
    coalesce(p[24], p[1]) AS pickups_lag_24,
    coalesce(p[168], p[24], p[1]) AS pickups_lag_168,
    d[1] AS dropoffs_lag_1,
    coalesce(d[24], d[1]) AS dropoffs_lag_24,
    coalesce(d[168], d[24], d[1]) AS dropoffs_lag_168,
    if(history_rows >= 24, list_avg(p[:24]), p[1]) AS pickups_rolling_24,
    if(history_rows >= 168, list_avg(p[:168]), pickups_rolling_24) AS pickups_rolling_168,
    list_avg(p) AS pickups_mean,
    list_stddev_samp(p) AS pickups_std,
    if(history_rows >= 24, list_avg(d[:24]), d[1]) AS dropoffs_rolling_24,
    if(history_rows >= 168, list_avg(d[:168]), dropoffs_rolling_24) AS dropoffs_rolling_168,
    list_avg(d) AS dropoffs_mean,
    list_stddev_samp(d) AS dropoffs_std,
    list_max(p) AS pickups_max,
    list_max(d) AS dropoffs_max
FROM histories
