WITH files AS (
    SELECT
        run_id,
        regexp_extract(file_name, '(?s)^confusion_(.+)[.]csv$', 1) AS model_key,
        ${csv_records} AS records
    FROM result_files
    WHERE model_key <> ''
),
cells AS (
    SELECT
        run_id,
        model_key,
        fields[1] AS true_label,
        unnest(records[1][2:]) AS predicted_label,
        unnest(fields[2:]) AS cell
    FROM (SELECT *, unnest(records[2:]) AS fields FROM files)
    WHERE len(fields) = len(records[1])
)
SELECT
    * EXCLUDE (cell),
    if(regexp_full_match(cell, '[0-9]{1,18}'), cell, NULL)::BIGINT AS cell_count
FROM cells
