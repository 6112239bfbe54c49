-- The most recent run, its hours numbered per station.
SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY forecast_time) AS step
FROM (
    SELECT DISTINCT
        station_id,
        forecast_time,
        coalesce(if(isfinite(predicted_pickups), predicted_pickups, NULL), 0) AS pickups,
        coalesce(if(isfinite(predicted_dropoffs), predicted_dropoffs, NULL), 0) - pickups
            AS net_flow
    FROM station_forecasts
    WHERE issued_at = (SELECT max(issued_at) FROM station_forecasts)
)
