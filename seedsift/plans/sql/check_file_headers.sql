SELECT
    file_id,
    file_path,
    CASE
        WHEN header = [] THEN 'empty'
        WHEN header = ${csv_header} THEN 'ok'
        WHEN list_sort(header) = list_sort(${csv_header}) THEN 'reordered'
        ELSE 'mismatch'
    END AS status,
    len(header)::INT AS column_count,
    [name FOR name IN ${csv_header} IF name NOT IN header] AS missing_columns,
    [name FOR name IN header IF name NOT IN ${csv_header}] AS unexpected_columns
FROM (SELECT *, coalesce((${csv_records})[1], []) AS header FROM split_files)
