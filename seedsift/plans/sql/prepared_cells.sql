-- One row per kept specimen and feature, with its clipped and its scaled value.
WITH featured AS (SELECT *, ${derived_features} FROM (${dedup_train_rows})),
known AS (
    SELECT class_label, (row_number() OVER (ORDER BY class_label) - 1)::INT AS class_index
    FROM featured
    WHERE split = 'train'
    GROUP BY class_label
),
cells AS (
    SELECT
        row_id,
        split,
        class_label,
        class_index,
        unnest(${feature_names}) AS measure,
        unnest([${features}]) AS value
    FROM featured
    LEFT JOIN known USING (class_label)
)
SELECT * FROM (${preprocessed_cells})
