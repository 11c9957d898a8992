WITH cells AS (
    SELECT *, min(value) OVER every AS low, (max(value) OVER every - low) / 50 AS width
    FROM (${measurement_cells})
    WHERE split = 'train' AND class_label IS NOT NULL AND value IS NOT NULL
    WINDOW every AS (PARTITION BY measure)
)
SELECT
    measure,
    class_label,
    if(width = 0, 0, least(49, floor((value - low) / width)))::INT AS bin,
    low + bin * width AS bin_start,
    low + (bin + 1) * width AS bin_end,
    count(*) AS value_count
FROM cells
GROUP BY ALL
