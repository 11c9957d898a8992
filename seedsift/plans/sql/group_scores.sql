-- Scores of the relation "judged", which has a struct "key", true_label and predicted_label.
WITH labels AS (
    SELECT
        key,
        label,
        count(*) FILTER (true_label = predicted_label) AS hits,
        count(*) FILTER (true_label = label) AS actual,
        count(*) FILTER (predicted_label = label) AS predicted
    FROM (SELECT *, unnest(list_distinct([true_label, predicted_label])) AS label FROM judged)
    WHERE true_label IS NOT NULL AND predicted_label IS NOT NULL
    GROUP BY key, label
)
SELECT unnest(key), * EXCLUDE (key)
FROM (
    SELECT
        key,
        sum(actual)::BIGINT AS row_count,
        sum(hits) / sum(actual) AS accuracy,
        avg(hits / greatest(predicted, 1)) AS macro_precision,
        avg(hits / greatest(actual, 1)) AS macro_recall,
        avg(2 * hits / (predicted + actual)) AS macro_f1
    FROM labels
    GROUP BY key
)
