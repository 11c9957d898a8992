WITH cells AS (${measurement_cells})
SELECT DISTINCT
    measure,
    list_position(${measure_names}, measure) AS measure_order,
    fill_value,
    lower_bound,
    upper_bound,
    mean,
    scale
FROM (${preprocessed_cells})
