-- uses: latest_forecast, latest_status
WITH RECURSIVE stock AS (
    SELECT station_id, 0::BIGINT AS step, coalesce(num_bikes_available, 10)::DOUBLE AS bikes
    FROM latest_forecast LEFT JOIN latest_status USING (station_id)
    WHERE latest_forecast.step = 1
    UNION ALL
    SELECT stock.station_id, coming.step, least(greatest(bikes + net_flow, 0), 20)
    FROM stock
    JOIN latest_forecast AS coming
        ON coming.station_id = stock.station_id AND coming.step = stock.step + 1
)
SELECT station_id, forecast_time, net_flow, bikes AS predicted_bikes
FROM latest_forecast JOIN stock USING (station_id, step)
