-- The profile of each split of the relation "cleaned".
WITH cells AS (
    SELECT split, unnest(${measure_names}) AS measure, unnest([${measures}]) AS value FROM cleaned
)
SELECT
    split,
    measure AS subject,
    unnest(['missing', 'count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS metric,
    unnest([
        count(*) - count(value), count(value), avg(value), stddev_samp(value), min(value),
        quantile_cont(value, 0.25), median(value), quantile_cont(value, 0.75), max(value)
    ]) AS metric_value
FROM cells
GROUP BY split, measure
UNION ALL
SELECT
    split,
    unnest(['*', '*', '*', 'class_label']),
    unnest(['rows', 'columns', 'duplicate_rows', 'missing']),
    unnest([
        count(*), 17, count(*) - count(DISTINCT (${measures}, class_label)),
        count(*) - count(class_label)
    ])
FROM cleaned
GROUP BY split
UNION ALL
SELECT split, name, 'class_count', count(*) FILTER (class_label = name)
FROM (SELECT *, unnest(${classes}) AS name FROM cleaned)
GROUP BY split, name
