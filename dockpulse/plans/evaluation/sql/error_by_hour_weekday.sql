-- uses: scored_predictions
SELECT
    hour(target_hour)::INT AS "hour",
    avg(abs(miss)) FILTER (isodow(target_hour) = 1) AS mae_mon,
    avg(abs(miss)) FILTER (isodow(target_hour) = 2) AS mae_tue,
    avg(abs(miss)) FILTER (isodow(target_hour) = 3) AS mae_wed,
    avg(abs(miss)) FILTER (isodow(target_hour) = 4) AS mae_thu,
    avg(abs(miss)) FILTER (isodow(target_hour) = 5) AS mae_fri,
    avg(abs(miss)) FILTER (isodow(target_hour) = 6) AS mae_sat,
    avg(abs(miss)) FILTER (isodow(target_hour) = 7) AS mae_sun
FROM scored_predictions
GROUP BY 1
