WITH cells AS (${median_filled_cells}),
training AS (SELECT * FROM cells WHERE is_training),
scores AS (
    SELECT
        measurement_id,
        model.class_label AS candidate_class,
        ${naive_bayes_score} AS log_likelihood,
        exp(log_likelihood - max(log_likelihood) OVER (PARTITION BY measurement_id)) AS weight
    FROM cells
    JOIN (${naive_bayes_model}) AS model USING (measure)
    WHERE split <> 'train'
    GROUP BY measurement_id, candidate_class
)
SELECT
    * EXCLUDE (weight),
    if(weight / sum(weight) OVER one_row < 1e-300, 0, weight / sum(weight) OVER one_row)
        AS probability,
    row_number() OVER (one_row ORDER BY log_likelihood DESC, candidate_class) = 1 AS is_predicted
FROM scores
WINDOW one_row AS (PARTITION BY measurement_id)
