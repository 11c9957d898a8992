WITH sections AS (
    SELECT run_id, part.key AS split, section.key AS name, section.value AS content
    FROM (${saved_profiles}), json_each(profile) AS part, json_each(part.value) AS section
    WHERE json_type(profile) = 'OBJECT'
),
entries AS (
    SELECT run_id, split, name, entry.key AS subject, entry.value AS content
    FROM sections, json_each(sections.content) AS entry
    WHERE json_type(sections.content) = 'OBJECT'
),
figures AS (
    SELECT run_id, split, '*' AS subject, name AS metric, content
    FROM sections
    WHERE name IN ('rows', 'columns', 'duplicate_rows')
    UNION ALL
    SELECT run_id, split, subject, if(name = 'missing', name, 'class_count'), content
    FROM entries
    WHERE name IN ('missing', 'class_counts')
    UNION ALL
    SELECT run_id, split, subject, figure.key, figure.value
    FROM entries, json_each(content) AS figure
    WHERE name = 'numeric_summary'
        AND figure.key IN ('count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max')
)
SELECT * EXCLUDE (content), content::DOUBLE AS metric_value
FROM figures
WHERE json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
