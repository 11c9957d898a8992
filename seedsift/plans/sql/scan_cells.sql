-- One row per distinct scan and feature, prepared with the state in the relation "prepared".
WITH state AS (
    SELECT DISTINCT measure, fill_value, lower_bound, upper_bound, mean, scale FROM prepared
),
scans AS (SELECT DISTINCT scan_id, lot_id, scanned_at, ${measure_numbers} FROM new_scans)
SELECT
    scan_id,
    lot_id,
    scanned_at,
    measure,
    least(greatest(coalesce(value, fill_value), lower_bound), upper_bound) AS clipped,
    (clipped - mean) / scale AS scaled
FROM (
    SELECT *, unnest(${feature_names}) AS measure, unnest([${features}]) AS value
    FROM (SELECT *, ${derived_features} FROM scans)
)
JOIN state USING (measure)
