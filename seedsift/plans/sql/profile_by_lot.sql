SELECT
    lot_id,
    measure,
    count(value) AS value_count,
    count(*) - count(value) AS missing_count,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM (
    SELECT lot_id, unnest(${measure_names}) AS measure, unnest([${measures}]) AS value
    FROM (SELECT lot_id, ${measure_numbers} FROM specimens)
)
GROUP BY lot_id, measure
