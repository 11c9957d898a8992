WITH training AS (SELECT * FROM (${median_filled_cells}) WHERE is_training)
SELECT * EXCLUDE (value_count) FROM (${naive_bayes_model})
