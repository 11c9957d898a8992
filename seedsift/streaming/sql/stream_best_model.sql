SELECT run_id, model_key, test_accuracy, written_at, count(*) OVER run AS candidate_count
FROM (${current_results})
WHERE engineered_features AND test_accuracy IS NOT NULL
WINDOW run AS (PARTITION BY run_id)
QUALIFY row_number() OVER (run ORDER BY test_accuracy DESC, model_key) = 1
