WITH prepared AS (${prepared_cells}) SELECT * FROM (${naive_bayes_predictions})
