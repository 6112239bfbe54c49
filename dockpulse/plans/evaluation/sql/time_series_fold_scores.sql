-- uses: scored_predictions
WITH numbered AS (
    SELECT
        *,
        count(*) OVER () AS n,
        n // 6 AS m,
        row_number() OVER (ORDER BY target_hour DESC, prediction_id DESC) - 1 AS from_end
    FROM scored_predictions
),
folds AS (
    SELECT
        (5 - from_end // m)::INT AS fold,
        min(n - from_end - 1) AS train_rows,
        count(*) AS test_rows,
        min(target_hour) AS first_hour,
        max(target_hour) AS last_hour,
        avg(abs(miss)) AS mae,
        CASE
            WHEN count(*) = 1 THEN NULL
            WHEN min(actual) = max(actual) THEN if(mae = 0, 1, 0)
            ELSE 1 - avg(miss * miss) / var_pop(actual)
        END AS r2
    FROM numbered
    WHERE from_end < 5 * m
    GROUP BY 1
)
SELECT *, avg(mae) OVER () AS mean_mae, avg(r2) OVER () AS mean_r2
FROM folds
