SELECT
    date_trunc('hour', scanned_at) AS hour_start,
    measure,
    count(*) AS scan_count,
    count(*) - count(value) AS missing_count,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value,
    max(value) AS max_value
FROM (
    SELECT scanned_at, unnest(${measure_names}) AS measure, unnest([${measures}]) AS value
    FROM (SELECT DISTINCT scan_id, scanned_at, ${measure_numbers} FROM new_scans)
)
GROUP BY ALL
