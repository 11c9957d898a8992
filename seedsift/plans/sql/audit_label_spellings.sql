SELECT
    class_label AS raw_label,
    ${repaired_label} AS repaired_label,
    CASE
        WHEN raw_label IN ${classes} THEN 'clean'
        WHEN repaired_label IN ${classes} THEN 'repaired'
        ELSE 'invalid'
    END AS status,
    count(*) AS row_count,
    min(row_id) AS first_row_id
FROM specimens
GROUP BY class_label
