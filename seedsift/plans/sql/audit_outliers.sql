WITH cells AS (${measurement_cells})
SELECT
    split,
    measure,
    count(*) FILTER (stored IS NULL) AS null_cells,
    count(*) FILTER (isnan(stored)) AS nan_cells,
    count(*) FILTER (isinf(stored)) AS infinite_cells,
    count(*) FILTER (value <= 0) AS non_positive_cells,
    count(*) FILTER (value < lower_bound) AS below_cells,
    count(*) FILTER (value > upper_bound) AS above_cells
FROM (${preprocessed_cells})
GROUP BY split, measure
