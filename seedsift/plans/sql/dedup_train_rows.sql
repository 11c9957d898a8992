SELECT *, if(split = 'train', count(*) OVER same, 1) AS copies
FROM (${clean_specimens})
WINDOW same AS (PARTITION BY split, ${measures}, class_label)
QUALIFY split <> 'train' OR row_id = min(row_id) OVER same
