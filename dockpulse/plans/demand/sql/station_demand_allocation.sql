-- uses: station_ride_shares, distinct_predictions
WITH network AS (
    SELECT coalesce(sum(latest), 0) AS total
    FROM (
        SELECT arg_max(predicted, (target_hour, prediction_id)) AS latest
        FROM distinct_predictions
        WHERE predicted IS NOT NULL
        GROUP BY area_id
    )
),
candidates AS (
    SELECT
        station_id,
        (SELECT "share" FROM station_ride_shares WHERE station_name = trim(name, ' ')) AS exact,
        (
            SELECT max("share") FROM station_ride_shares
            WHERE lower(station_name) = lower(trim(name, ' '))
        ) AS caseless
    FROM stations
)
SELECT
    station_id,
    CASE WHEN exact IS NOT NULL THEN 'exact' WHEN caseless IS NOT NULL THEN 'caseless'
        ELSE 'default' END AS "matched",
    coalesce(exact, caseless, 0.005) AS "share",
    greatest(total, 0) AS system_rides,
    round(system_rides * "share")::BIGINT AS predicted_demand,
    if(total < 0, 'medium', 'high') AS confidence
FROM candidates, network
