WITH prepared AS (${prepared_cells}),
training AS (SELECT *, clipped AS x FROM prepared WHERE split = 'train'),
scores AS (
    SELECT
        scan_id,
        lot_id,
        scanned_at,
        model.class_label,
        ${naive_bayes_score} AS score,
        max(score) OVER (PARTITION BY scan_id) AS best
    FROM (SELECT *, clipped AS x FROM (${scan_cells}))
    JOIN (${naive_bayes_model}) AS model USING (measure)
    GROUP BY scan_id, lot_id, scanned_at, model.class_label
)
SELECT
    scan_id,
    lot_id,
    scanned_at,
    min(class_label) FILTER (score = best) AS predicted_label,
    1 / sum(exp(score - best)) AS confidence
FROM scores
GROUP BY ALL
