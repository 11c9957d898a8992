WITH cleaned AS (
    SELECT split, list_filter([COLUMNS(${measure_names})], lambda x: isfinite(x))[1], class_label
    FROM measurements
)
SELECT * FROM (${split_profile})
