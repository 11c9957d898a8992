SELECT
    eval_id,
    model_key,
    max(accuracy) FILTER (split = 'train') AS train_accuracy,
    max(accuracy) FILTER (split = 'test') AS test_accuracy,
    if(abs(train_accuracy - test_accuracy) < 1e-12, 0, train_accuracy - test_accuracy)
        AS accuracy_gap,
    max(macro_f1) FILTER (split = 'train') AS train_macro_f1,
    max(macro_f1) FILTER (split = 'test') AS test_macro_f1,
    if(abs(train_macro_f1 - test_macro_f1) < 1e-12, 0, train_macro_f1 - test_macro_f1)
        AS macro_f1_gap
FROM (${classification_scores})
WHERE split IN ('train', 'test')
GROUP BY eval_id, model_key
