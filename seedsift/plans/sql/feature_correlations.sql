WITH cells AS (SELECT * FROM (${measurement_cells}) WHERE split = 'train')
SELECT
    a.measure AS measure_a,
    b.measure AS measure_b,
    count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'nan') AS correlation
FROM cells AS a
JOIN cells AS b USING (measurement_id)
WHERE list_position(${measure_names}, a.measure) < list_position(${measure_names}, b.measure)
GROUP BY ALL
