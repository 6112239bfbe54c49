-- uses: scored_predictions
SELECT
    side,
    row_number() OVER (PARTITION BY side ORDER BY direction * abs(miss), prediction_id)::INT
        AS place,
    prediction_id,
    area_id,
    target_hour,
    actual,
    predicted,
    abs(miss) AS abs_error
FROM scored_predictions, (VALUES ('best', 1), ('worst', -1)) AS sides (side, direction)
QUALIFY place <= 5
