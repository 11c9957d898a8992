WITH records AS (
    SELECT
        run_id,
        model_key,
        noise_type,
        strength,
        list_filter([COLUMNS('^test_')], lambda score: isfinite(score))[1]
    FROM robustness_results
    QUALIFY row_number() OVER (
        PARTITION BY run_id, model_key, noise_type, strength
        ORDER BY written_at DESC, record_id DESC
    ) = 1
),
baselines AS (SELECT * FROM records WHERE noise_type = 'clean' AND strength = 0)
SELECT
    run_id,
    model_key,
    records.noise_type,
    records.strength,
    row_number() OVER (
        PARTITION BY run_id, model_key, records.noise_type ORDER BY records.strength
    )::INT AS strength_step,
    records.test_accuracy,
    records.test_macro_f1,
    baselines.test_accuracy - records.test_accuracy AS accuracy_drop,
    baselines.test_macro_f1 - records.test_macro_f1 AS macro_f1_drop
FROM records
LEFT JOIN baselines USING (run_id, model_key)
WHERE records.noise_type <> 'clean'
