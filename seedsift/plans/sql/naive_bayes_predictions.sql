-- Fit on the train rows of the relation "prepared", and classify all its rows.
WITH cells AS (SELECT *, clipped AS x FROM prepared),
training AS (SELECT * FROM cells WHERE split = 'train')
SELECT row_id, split, cells.class_label, model.class_label AS predicted_label
FROM cells
JOIN (${naive_bayes_model}) AS model USING (measure)
GROUP BY row_id, split, cells.class_label, predicted_label
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY ${naive_bayes_score} DESC, predicted_label
) = 1
