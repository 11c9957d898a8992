WITH judged AS (
    SELECT
        *,
        len(probabilities) = 7 AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1]) = 7
            AS sound,
        if(sound, probabilities[list_position(${classes}, true_label)], NULL) AS chance
    FROM (${distinct_predictions})
)
SELECT
    eval_id,
    model_key,
    split,
    count(chance) AS used_rows,
    count(*) - count(chance) AS skipped_rows,
    avg(-ln(least(greatest(chance, pow(2, -52)), 1 - pow(2, -52)))) FILTER (chance IS NOT NULL)
        AS log_loss
FROM judged
GROUP BY ALL
