SELECT chart, run_id, count(*) AS row_count, count(DISTINCT model_key) AS model_count
FROM (
    SELECT 'accuracy' AS chart, run_id, model_key FROM (${rank_models})
    UNION ALL SELECT 'efficiency', run_id, model_key FROM (${rank_model_efficiency})
    UNION ALL SELECT 'loss', run_id, model_key FROM (${loss_series})
    UNION ALL SELECT 'robustness', run_id, model_key FROM (${robustness_drops})
    UNION ALL SELECT 'ablation', run_id, model_key FROM (${ablation_lift})
    UNION ALL SELECT 'confusion', run_id, model_key FROM (${read_confusion_files})
    UNION ALL SELECT 'importance', run_id, model_key FROM (${top_feature_importances})
)
GROUP BY chart, run_id
