SELECT
    run_id,
    model_key,
    engineered_features,
    record_id,
    list_filter([COLUMNS('_(accuracy|macro_.*|seconds)$')], lambda score: isfinite(score))[1],
    inference_timings,
    test_rows,
    model_bytes,
    written_at
FROM model_results
QUALIFY row_number() OVER (
    PARTITION BY run_id, model_key, engineered_features ORDER BY written_at DESC, record_id DESC
) = 1
