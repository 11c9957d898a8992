SELECT
    row_id,
    lot_id,
    split,
    class_label AS raw_label,
    ${repaired_label} AS repaired_label,
    if(coalesce(repaired_label, '') = '', 'missing', 'unknown') AS reason
FROM specimens
WHERE class_label IS NULL OR repaired_label NOT IN ${classes}
