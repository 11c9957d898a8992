SELECT
    run_id,
    model_key,
    max(test_accuracy) FILTER (NOT engineered_features) AS raw_accuracy,
    max(test_accuracy) FILTER (engineered_features) AS engineered_accuracy,
    engineered_accuracy - raw_accuracy AS lift,
    row_number() OVER (PARTITION BY run_id ORDER BY lift DESC, model_key)::INT AS lift_rank
FROM (${current_results})
GROUP BY run_id, model_key
