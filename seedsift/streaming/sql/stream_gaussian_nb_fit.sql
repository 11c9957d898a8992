WITH training AS (
    SELECT *, value AS x
    FROM (${measurement_cells})
    WHERE split = 'train' AND class_label IS NOT NULL
)
SELECT * EXCLUDE (epsilon) FROM (${naive_bayes_model})
