WITH cells AS (
    SELECT
        eval_id,
        model_key,
        true_label,
        predicted_label,
        count(*) AS n,
        sum(n) OVER (PARTITION BY eval_id, model_key, true_label) AS class_rows
    FROM (${distinct_predictions})
    WHERE split = 'test' AND true_label IS NOT NULL AND predicted_label IS NOT NULL
    GROUP BY eval_id, model_key, true_label, predicted_label
)
SELECT
    eval_id,
    model_key,
    row_number() OVER (model ORDER BY n DESC, true_label, predicted_label)::INT AS error_rank,
    true_label,
    predicted_label,
    n AS error_count,
    n / sum(n) OVER model AS share_of_errors,
    n / class_rows AS share_of_class
FROM cells
WHERE true_label <> predicted_label
WINDOW model AS (PARTITION BY eval_id, model_key)
QUALIFY error_rank <= 3
