WITH stored AS (
    SELECT split, count(*) - count(DISTINCT (${measures}, class_label)) AS raw_duplicates
    FROM specimens
    WHERE ${repaired_label} IN ${classes}
    GROUP BY split
)
SELECT
    split,
    count(*) AS row_count,
    raw_duplicates,
    count(*) - count(DISTINCT (${measures}, class_label)) AS clean_duplicates,
    clean_duplicates - raw_duplicates AS uncovered_duplicates
FROM (${clean_specimens})
JOIN stored USING (split)
GROUP BY split, raw_duplicates
