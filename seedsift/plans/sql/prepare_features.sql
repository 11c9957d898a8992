SELECT row_id, split, ${features}, class_label, class_index
FROM (
    PIVOT (${prepared_cells}) ON measure IN (${features}) USING first(clipped)
    GROUP BY row_id, split, class_label, class_index
)
