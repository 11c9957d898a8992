-- Fit on the relation "training", which has class_label, measure and x.
WITH smoothing AS (
    SELECT greatest(1e-9 * max(variance), pow(2, -52)) AS epsilon
    FROM (SELECT var_pop(x) AS variance FROM training GROUP BY measure)
)
SELECT
    class_label,
    measure,
    count(*) AS class_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY measure) AS prior,
    count(x) AS value_count,
    avg(x) AS mean,
    var_pop(x) + (FROM smoothing) AS variance,
    (FROM smoothing) AS epsilon
FROM training
GROUP BY class_label, measure
QUALIFY value_count > 0
