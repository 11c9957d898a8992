WITH figures AS (${read_result_tables}),
charts (file_name, metric, chart, direction) AS (
    VALUES
        ('model_comparison.csv', 'test_accuracy', 'accuracy', -1),
        ('model_comparison.csv', 'accuracy_gap', 'overfitting', -1),
        ('model_comparison.csv', 'train_seconds', 'efficiency', 1),
        ('model_comparison.csv', 'inference_ms_per_sample', 'efficiency', 1),
        ('model_comparison.csv', 'model_size_mb', 'efficiency', 1),
        ('loss_history.csv', 'train_loss', 'loss', NULL),
        ('loss_history.csv', 'val_loss', 'loss', NULL),
        ('robustness.csv', 'accuracy_drop', 'robustness', NULL),
        ('feature_ablation.csv', 'test_accuracy', 'ablation', NULL)
)
SELECT
    run_id,
    chart,
    model_key,
    CASE chart
        WHEN 'robustness' THEN noise_type
        WHEN 'ablation' THEN if(engineered_features, 'engineered', 'raw')
        ELSE metric
    END AS series,
    NULL::TEXT AS category,
    CASE
        WHEN direction IS NULL THEN coalesce(strength, epoch)
        ELSE row_number() OVER (
            PARTITION BY run_id, chart, metric
            ORDER BY direction * metric_value NULLS LAST, model_key
        )
    END AS point_position,
    metric_value AS point_value
FROM figures JOIN charts USING (file_name, metric)
UNION ALL
SELECT run_id, 'confusion', model_key, true_label, predicted_label, NULL, cell_count
FROM (${read_confusion_files})
UNION ALL
SELECT run_id, 'importance', model_key, 'importance', feature, importance_rank, importance
FROM (${top_feature_importances})
