SELECT
    run_id,
    model_key,
    model_name,
    test_accuracy,
    test_macro_f1,
    train_accuracy - test_accuracy AS accuracy_gap,
    train_macro_f1 - test_macro_f1 AS macro_f1_gap,
    row_number() OVER (run ORDER BY test_accuracy DESC, model_key)::INT AS accuracy_rank,
    row_number() OVER (run ORDER BY accuracy_gap DESC, model_key)::INT AS gap_rank
FROM (${current_results})
LEFT JOIN model_specs USING (model_key)
WHERE engineered_features
WINDOW run AS (PARTITION BY run_id)
