SELECT
    obs_date,
    avg(value) FILTER (datatype = 'TMAX') AS tmax,
    avg(value) FILTER (datatype = 'TMIN') AS tmin,
    avg(value) FILTER (datatype = 'PRCP') AS prcp,
    fetch_no
FROM weather_observations
WHERE isfinite(value) AND datatype IN ('TMAX', 'TMIN', 'PRCP')
GROUP BY obs_date, fetch_no
QUALIFY fetch_no = min(fetch_no) OVER (PARTITION BY obs_date)
