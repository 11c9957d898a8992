WITH files AS (
    SELECT
        run_id,
        file_name,
        ${csv_records} AS records,
        CASE file_name
            WHEN 'robustness.csv' THEN ['model_key', 'noise_type', 'strength']
            WHEN 'loss_history.csv' THEN ['model_key', 'epoch']
            ELSE ['model_key', 'engineered_features']
        END AS keys
    FROM result_tables
    WHERE file_name IN (
        'model_comparison.csv', 'feature_ablation.csv', 'robustness.csv', 'loss_history.csv'
    )
    QUALIFY table_id = max(table_id) OVER (PARTITION BY run_id, file_name)
),
lines AS (
    SELECT
        * EXCLUDE (records),
        records[1] AS header,
        unnest(records[2:]) AS fields,
        generate_subscripts(records[2:], 1) AS line_number
    FROM files
    WHERE list_has_all(records[1], keys) AND list_unique(records[1]) = len(records[1])
),
cells AS (
    SELECT
        *,
        if(regexp_full_match(cell, ${number_pattern}), try_cast(cell AS DOUBLE), NULL) AS parsed,
        if(isfinite(parsed), parsed, NULL) AS metric_value
    FROM (
        SELECT run_id, file_name, line_number, keys, unnest(header) AS metric, unnest(fields) AS cell
        FROM lines
        WHERE len(fields) = len(header)
    )
),
typed AS (
    SELECT
        run_id,
        file_name,
        line_number,
        count(*) AS key_count,
        max(nullif(cell, '')) FILTER (metric = 'model_key') AS model_key,
        max(lower(cell) = 'true') FILTER (
            metric = 'engineered_features' AND lower(cell) IN ('true', 'false')
        ) AS engineered_features,
        max(nullif(cell, '')) FILTER (metric = 'noise_type') AS noise_type,
        max(metric_value) FILTER (metric = 'strength') AS strength,
        max(try_cast(cell AS INTEGER)) FILTER (
            metric = 'epoch' AND regexp_full_match(cell, '[0-9]{1,9}')
        ) AS epoch
    FROM cells
    WHERE list_contains(keys, metric)
    GROUP BY ALL
),
latest AS (
    FROM typed
    WHERE key_count = list_count(
        [model_key, engineered_features::TEXT, noise_type, strength::TEXT, epoch::TEXT]
    )
    QUALIFY line_number = max(line_number) OVER (
        PARTITION BY run_id, file_name, model_key, engineered_features, noise_type, strength, epoch
    )
)
SELECT latest.* EXCLUDE (line_number, key_count), metric, metric_value
FROM latest JOIN cells USING (run_id, file_name, line_number)
WHERE NOT list_contains(keys, metric) AND metric NOT IN ('', 'model')
