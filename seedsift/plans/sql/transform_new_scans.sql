WITH prepared AS (${prepared_cells})
PIVOT (${scan_cells}) ON measure IN (${features}) USING first(scaled) GROUP BY scan_id
