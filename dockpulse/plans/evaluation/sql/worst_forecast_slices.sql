-- uses: forecast_bias_slices
SELECT
    dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY round(mae, 9) DESC, slice)::INT AS place,
    slice,
    n,
    mae,
    bias,
    if(bias > 0, 'over', 'under') AS direction
FROM forecast_bias_slices
QUALIFY place <= 3
