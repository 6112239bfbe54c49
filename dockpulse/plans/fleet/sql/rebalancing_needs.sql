-- uses: projected_inventory
SELECT
    station_id,
    forecast_time AS breach_time,
    predicted_bikes,
    if(predicted_bikes < 3, 'ADD', 'REMOVE') AS "action",
    ceil(if(predicted_bikes < 3, 5 - predicted_bikes, predicted_bikes - 15))::INT AS bikes_needed,
    CASE
        WHEN predicted_bikes IN (0, 20) THEN 'CRITICAL'
        WHEN predicted_bikes <= 1 OR predicted_bikes >= 19 THEN 'HIGH'
        ELSE 'MEDIUM'
    END AS priority,
    epoch(forecast_time - (SELECT min(forecast_time) FROM projected_inventory)) / 3600
        AS hours_until
FROM projected_inventory
WHERE predicted_bikes < 3 OR predicted_bikes > 17
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY forecast_time) = 1
