WITH cells AS (${measurement_cells})
SELECT measurement_id, split, ${measures}, class_label
FROM (
    PIVOT (${preprocessed_cells}) ON measure IN (${measures}) USING first(filled)
    GROUP BY measurement_id, split, class_label
)
