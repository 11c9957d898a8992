-- One row per cell of measurements; value is null unless the stored number is finite.
SELECT *, if(isfinite(stored), stored, NULL) AS value
FROM (
    SELECT
        measurement_id,
        split,
        class_label,
        unnest(${measure_names}) AS measure,
        unnest([${measures}]) AS stored
    FROM measurements
)
