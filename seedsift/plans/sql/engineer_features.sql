SELECT measurement_id, split, ${derived_features}
FROM (
    PIVOT (${measurement_cells}) ON measure IN (${measures}) USING first(value)
    GROUP BY measurement_id, split
)
