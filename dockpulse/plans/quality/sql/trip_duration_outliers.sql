-- uses: stored_trips
WITH lengths AS (
    SELECT 'recorded' AS measure, duration AS length FROM stored_trips
    UNION ALL
    SELECT 'elapsed', (epoch_us(stop_time) - epoch_us(start_time)) / 1e6 FROM stored_trips
),
limits AS (
    SELECT measure, quantile_cont(length, 0.01) AS p01, quantile_cont(length, 0.99) AS p99
    FROM lengths
    GROUP BY measure
)
SELECT
    measure,
    count(length) AS n,
    p01,
    p99,
    count(*) FILTER (length > p99) AS above_p99,
    count(*) FILTER (length <= 0) AS non_positive
FROM lengths JOIN limits USING (measure)
GROUP BY measure, p01, p99
