-- uses: station_hour_flows
SELECT
    station_name,
    hour_start,
    dense_rank() OVER (ORDER BY station_name) - 1 AS station_code,
    pickups,
    dropoffs,
    net_flow,
    avg(pickups) OVER (PARTITION BY station_name) AS station_avg_pickups,
    avg(pickups) OVER last_3 AS pickups_mean_3,
    stddev_samp(pickups) OVER last_3 AS pickups_std_3,
    avg(pickups) OVER last_6 AS pickups_mean_6,
    stddev_samp(pickups) OVER last_6 AS pickups_std_6,
    avg(pickups) OVER last_12 AS pickups_mean_12,
    stddev_samp(pickups) OVER last_12 AS pickups_std_12,
    avg(pickups) OVER last_24 AS pickups_mean_24,
    stddev_samp(pickups) OVER last_24 AS pickups_std_24,
    avg(dropoffs) OVER last_3 AS dropoffs_mean_3,
    stddev_samp(dropoffs) OVER last_3 AS dropoffs_std_3,
    avg(dropoffs) OVER last_6 AS dropoffs_mean_6,
    stddev_samp(dropoffs) OVER last_6 AS dropoffs_std_6,
    avg(dropoffs) OVER last_12 AS dropoffs_mean_12,
    stddev_samp(dropoffs) OVER last_12 AS dropoffs_std_12,
    avg(dropoffs) OVER last_24 AS dropoffs_mean_24,
    stddev_samp(dropoffs) OVER last_24 AS dropoffs_std_24,
    avg(net_flow) OVER last_3 AS net_flow_mean_3,
    stddev_samp(net_flow) OVER last_3 AS net_flow_std_3,
    avg(net_flow) OVER last_6 AS net_flow_mean_6,
    stddev_samp(net_flow) OVER last_6 AS net_flow_std_6,
    avg(net_flow) OVER last_12 AS net_flow_mean_12,
    stddev_samp(net_flow) OVER last_12 AS net_flow_std_12,
    avg(net_flow) OVER last_24 AS net_flow_mean_24,
    stddev_samp(net_flow) OVER last_24 AS net_flow_std_24
FROM station_hour_flows
WINDOW
    last_3 AS (PARTITION BY station_name ORDER BY hour_start ROWS 2 PRECEDING),
    last_6 AS (PARTITION BY station_name ORDER BY hour_start ROWS 5 PRECEDING),
    last_12 AS (PARTITION BY station_name ORDER BY hour_start ROWS 11 PRECEDING),
    last_24 AS (PARTITION BY station_name ORDER BY hour_start ROWS 23 PRECEDING)
