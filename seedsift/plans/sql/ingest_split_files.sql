SELECT file_id, split, ${measure_numbers}, ${repaired_label} AS class_label
FROM (${delivered_records})
WHERE field_count = 17 AND ${repaired_label} IN ${classes}
