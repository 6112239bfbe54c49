-- uses: trip_numbers
SELECT
    column_name,
    count(cell) AS n,
    avg(cell) AS mean,
    stddev_samp(cell) AS std,
    min(cell) AS minimum,
    quantile_cont(cell, 0.01) AS p01,
    quantile_cont(cell, 0.25) AS p25,
    quantile_cont(cell, 0.5) AS p50,
    quantile_cont(cell, 0.75) AS p75,
    quantile_cont(cell, 0.99) AS p99,
    max(cell) AS maximum
FROM trip_numbers
GROUP BY column_name
