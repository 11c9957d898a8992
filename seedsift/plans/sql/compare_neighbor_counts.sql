WITH judged AS (
    SELECT {k: k} AS key, class_label AS true_label, predicted_label
    FROM (${neighbor_votes})
    WHERE split = 'val'
)
SELECT
    k,
    row_count AS val_rows,
    accuracy AS val_accuracy,
    macro_f1 AS val_macro_f1,
    row_number() OVER (ORDER BY accuracy DESC, k) = 1 AS selected
FROM (${group_scores})
