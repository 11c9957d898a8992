WITH judged AS (
    SELECT struct_pack(eval_id, model_key, split) AS key, * FROM (${distinct_predictions})
)
SELECT * FROM (${group_scores})
