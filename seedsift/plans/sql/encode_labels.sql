WITH known AS (
    SELECT class_label, (row_number() OVER (ORDER BY class_label) - 1)::INT AS class_index
    FROM measurements
    WHERE split = 'train' AND class_label IS NOT NULL
    GROUP BY class_label
)
SELECT
    measurement_id,
    split,
    class_label,
    class_index,
    CASE WHEN class_label IS NULL THEN 'missing' WHEN class_index IS NULL THEN 'unseen' ELSE 'known'
    END AS status
FROM measurements
LEFT JOIN known USING (class_label)
