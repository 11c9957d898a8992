WITH kinds AS (
    SELECT
        split,
        measure,
        CASE
            WHEN coalesce(cell, '') = '' THEN 'blank_cells'
            WHEN cell = '?' THEN 'question_cells'
            WHEN regexp_full_match(cell, ${number_pattern}) THEN 'plain_cells'
            WHEN regexp_full_match(cell, ${number_pattern} || ' *[cC][mM]') THEN 'unit_cells'
            WHEN regexp_matches(cell, ${number_pattern}) THEN 'embedded_cells'
            ELSE 'unreadable_cells'
        END AS kind
    FROM (
        SELECT split, unnest(${measure_names}) AS measure, trim(unnest([${measures}]), ' ') AS cell
        FROM specimens
    )
)
PIVOT kinds
ON kind IN (blank_cells, question_cells, plain_cells, unit_cells, embedded_cells, unreadable_cells)
USING count(*)
