SELECT
    run_id,
    accuracy_rank,
    model_key,
    model_name,
    printf('%.2f%%', 100 * test_accuracy) AS accuracy_text,
    printf('%.2f%%', 100 * test_macro_f1) AS macro_f1_text,
    train_seconds,
    inference_ms_per_sample,
    model_size_mb
FROM (${rank_models})
JOIN (${rank_model_efficiency}) USING (run_id, model_key)
