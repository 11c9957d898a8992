-- The records under a proper header, with their field count and their fields as columns.
WITH files AS (SELECT *, ${csv_records} AS records FROM split_files),
records AS (
    SELECT file_id, file_path, split, unnest(records[2:]) AS fields
    FROM files
    WHERE records[1] = ${csv_header}
),
cells AS (
    SELECT
        * EXCLUDE (fields),
        len(fields) AS field_count,
        unnest(${measure_names} || ['class_label']) AS name,
        unnest(fields) AS cell
    FROM (SELECT *, row_number() OVER () AS record_id FROM records)
)
PIVOT cells ON name IN (${measures}, class_label) USING first(cell)
