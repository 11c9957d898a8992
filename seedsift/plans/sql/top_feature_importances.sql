WITH files AS (
    SELECT
        file_id,
        run_id,
        regexp_extract(file_name, '(?s)^feature_importance_(.+)[.]csv$', 1) AS model_key,
        ${csv_records} AS records
    FROM result_files
    WHERE model_key <> ''
),
entries AS (
    SELECT *, fields[1] AS feature, TRY_CAST(fields[2] AS DOUBLE) AS importance
    FROM (SELECT *, unnest(records[2:]) AS fields FROM files)
    WHERE records[1] = ['feature', 'importance']
        AND len(fields) = 2
        AND regexp_full_match(fields[2], ${number_pattern})
        AND isfinite(importance)
)
SELECT
    run_id,
    model_key,
    row_number() OVER (PARTITION BY file_id ORDER BY importance DESC, feature)::INT
        AS importance_rank,
    feature,
    importance
FROM entries
QUALIFY importance_rank <= 12
