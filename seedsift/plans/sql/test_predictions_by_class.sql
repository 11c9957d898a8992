-- Each test prediction between valid classes, once for every class name.
SELECT *, unnest(${classes}) AS name
FROM (${distinct_predictions})
WHERE split = 'test' AND true_label IN ${classes} AND predicted_label IN ${classes}
