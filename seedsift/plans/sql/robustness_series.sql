SELECT
    run_id,
    noise_type,
    CASE noise_type
        WHEN 'gaussian' THEN 'Gaussian noise'
        WHEN 'impulse' THEN 'Impulse noise'
        WHEN 'missing' THEN 'Missing values'
        WHEN 'label' THEN 'Label noise'
        ELSE noise_type
    END AS noise_title,
    model_key,
    model_name,
    list(strength ORDER BY strength) AS strengths,
    list(accuracy_drop ORDER BY strength) AS accuracy_drops,
    list(macro_f1_drop ORDER BY strength) AS macro_f1_drops
FROM (${robustness_drops})
LEFT JOIN model_specs USING (model_key)
GROUP BY ALL
