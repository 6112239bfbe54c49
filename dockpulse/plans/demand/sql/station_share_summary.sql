-- uses: station_ride_shares
SELECT
    count(*) AS stations,
    sum(rides)::BIGINT AS rides,
    avg("share") AS mean,
    stddev_samp("share") AS std,
    min("share") AS minimum,
    quantile_cont("share", 0.25) AS q25,
    quantile_cont("share", 0.5) AS median,
    quantile_cont("share", 0.75) AS q75,
    max("share") AS maximum
FROM station_ride_shares
HAVING count(*) > 0
