SELECT
    run_id,
    model_key,
    model_name,
    engineered_features,
    if(engineered_features, 'With derived features', 'Measures only') AS feature_set,
    test_accuracy,
    test_macro_f1
FROM (${current_results})
LEFT JOIN model_specs USING (model_key)
