WITH every_feature AS (${prepared_cells}),
judged AS (
    SELECT {engineered_features: true, split: split} AS key, class_label AS true_label, *
    FROM (WITH prepared AS (FROM every_feature) FROM (${naive_bayes_predictions}))
    UNION ALL
    SELECT {engineered_features: false, split: split}, class_label, *
    FROM (
        WITH prepared AS (FROM every_feature WHERE measure IN ${measure_names})
        FROM (${naive_bayes_predictions})
    )
)
SELECT
    *,
    train_accuracy - test_accuracy AS accuracy_gap,
    train_macro_f1 - test_macro_f1 AS macro_f1_gap
FROM (
    PIVOT (${group_scores}) ON split IN (train, test)
    USING
        first(accuracy) AS accuracy,
        first(macro_f1) AS macro_f1,
        first(macro_precision) AS macro_precision,
        first(macro_recall) AS macro_recall
    GROUP BY engineered_features
)
