SELECT
    split,
    name AS class_label,
    count(*) FILTER (label = name) AS row_count,
    row_count / count(*) AS share,
    row_number() OVER (PARTITION BY split ORDER BY row_count DESC, name)::INT AS class_rank
FROM (SELECT split, class_label AS label, unnest(${classes}) AS name FROM (${clean_specimens}))
GROUP BY split, name
