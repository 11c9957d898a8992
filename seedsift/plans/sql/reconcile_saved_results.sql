WITH saved AS (
    SELECT run_id, file_name, model_key, engineered_features, map(list(metric), list(metric_value)) AS figure
    FROM (${read_result_tables})
    WHERE engineered_features IS NOT NULL
    GROUP BY ALL
),
classes AS (
    SELECT
        run_id,
        model_key,
        label,
        bool_or(cell_count IS NULL) AS is_broken,
        sum(if(true_label = predicted_label, cell_count, 0)) AS hits,
        sum(if(true_label = label, cell_count, 0)) AS actual,
        sum(if(predicted_label = label, cell_count, 0)) AS predicted
    FROM (
        SELECT *, unnest(list_distinct([true_label, predicted_label])) AS label
        FROM (${read_confusion_files})
        WHERE cell_count IS DISTINCT FROM 0
    )
    GROUP BY ALL
),
matrices AS (
    SELECT
        run_id,
        model_key,
        MAP {
            'test_accuracy': sum(hits) / sum(actual),
            'test_macro_f1': avg(2 * hits / (predicted + actual)),
            'test_macro_precision': avg(hits / greatest(predicted, 1)),
            'test_macro_recall': avg(hits / greatest(actual, 1))
        } AS figure
    FROM classes
    GROUP BY run_id, model_key
    HAVING NOT bool_or(is_broken)
),
checks AS (
    SELECT basis, 'test_' || score AS metric, score
    FROM
        unnest(['confusion', 'ablation']) AS bases (basis),
        unnest(['accuracy', 'macro_f1', 'macro_precision', 'macro_recall']) AS scores (score)
    UNION ALL
    SELECT 'comparison', score || '_gap', score FROM unnest(['accuracy', 'macro_f1']) AS gaps (score)
)
SELECT
    run_id,
    model_key,
    engineered_features,
    basis,
    metric,
    own.figure[metric] AS saved_value,
    CASE basis
        WHEN 'confusion' THEN matrices.figure[metric]
        WHEN 'ablation' THEN ablated.figure[metric]
        ELSE [
            gap FOR gap IN [own.figure['train_' || score] - own.figure['test_' || score]]
            IF isfinite(gap)
        ][1]
    END AS expected_value,
    CASE
        WHEN abs(saved_value - expected_value) <= 0.0000025 THEN 'agrees'
        WHEN abs(saved_value - expected_value) > 0.0000025 THEN 'differs'
        ELSE 'unchecked'
    END AS status
FROM (FROM saved WHERE file_name = 'model_comparison.csv') AS own
LEFT JOIN (FROM saved WHERE file_name = 'feature_ablation.csv') AS ablated
    USING (run_id, model_key, engineered_features)
LEFT JOIN matrices USING (run_id, model_key)
JOIN checks ON true
