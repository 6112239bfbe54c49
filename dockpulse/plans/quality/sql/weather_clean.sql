-- uses: weather_daily_upsert
SELECT
    obs_date,
    coalesce(daily.tmax, medians.tmax) AS tmax,
    coalesce(daily.tmin, medians.tmin) AS tmin,
    coalesce(daily.prcp, medians.prcp) AS prcp,
    (daily.tmax IS NULL AND medians.tmax IS NOT NULL)::INT
        + (daily.tmin IS NULL AND medians.tmin IS NOT NULL)::INT
        + (daily.prcp IS NULL AND medians.prcp IS NOT NULL)::INT AS filled
FROM weather_daily_upsert AS daily,
    (SELECT median(COLUMNS('tmax|tmin|prcp')) FROM weather_daily_upsert) AS medians
