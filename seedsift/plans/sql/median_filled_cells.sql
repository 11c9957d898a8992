-- The cells of measurements as x, filled with the medians of the labelled train rows.
SELECT
    *,
    split = 'train' AND class_label IS NOT NULL AS is_training,
    coalesce(value, median(value) FILTER (is_training) OVER (PARTITION BY measure)) AS x
FROM (${measurement_cells})
