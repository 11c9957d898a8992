SELECT row_id, lot_id, split, ${measure_numbers}, ${repaired_label} AS class_label
FROM specimens
WHERE ${repaired_label} IN ${classes}
