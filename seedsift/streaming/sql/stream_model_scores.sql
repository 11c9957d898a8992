WITH judged AS (
    SELECT {score_date: scored_at::DATE, model_key: model_key, split: split} AS key, *
    FROM (${distinct_predictions})
)
SELECT * EXCLUDE (macro_precision, macro_recall) FROM (${group_scores})
