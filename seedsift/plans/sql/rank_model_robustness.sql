SELECT
    run_id,
    model_key,
    count(*) AS setting_count,
    round(avg(accuracy_drop), 10) AS mean_accuracy_drop,
    row_number() OVER (PARTITION BY run_id ORDER BY mean_accuracy_drop, model_key)::INT
        AS robustness_rank,
    robustness_rank = 1 AS most_robust
FROM (${robustness_drops})
WHERE accuracy_drop IS NOT NULL
GROUP BY run_id, model_key
