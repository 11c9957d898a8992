WITH best AS (
    SELECT DISTINCT ON (run_id) *
    FROM (${current_results})
    LEFT JOIN model_specs USING (model_key)
    WHERE engineered_features AND test_accuracy IS NOT NULL
    ORDER BY test_accuracy DESC, model_key
),
quality AS (
    SELECT
        run_id,
        [
            if(json_type(figure) IN ('BIGINT', 'UBIGINT'), TRY_CAST(figure AS BIGINT), NULL)
            FOR figure IN json_extract(profile, [
                '$.train.rows', '$.train.duplicate_rows', '$.train.missing.Perimeter',
                '$.train.missing.Solidity'
            ])
        ] AS counts
    FROM (${saved_profiles})
)
SELECT
    run_id,
    model_key,
    model_name,
    test_accuracy,
    printf('%.2f%%', 100 * test_accuracy) AS accuracy_text,
    test_macro_f1,
    train_seconds,
    counts[1] AS train_rows,
    counts[2] AS duplicate_rows,
    counts[3] AS missing_perimeter,
    counts[4] AS missing_solidity
FROM experiment_runs
LEFT JOIN best USING (run_id)
LEFT JOIN quality USING (run_id)
