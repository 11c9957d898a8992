SELECT
    eval_id,
    model_key,
    name AS true_label,
    count(*) FILTER (answer = 'BARBUNYA') AS pred_barbunya,
    count(*) FILTER (answer = 'BOMBAY') AS pred_bombay,
    count(*) FILTER (answer = 'CALI') AS pred_cali,
    count(*) FILTER (answer = 'DERMASON') AS pred_dermason,
    count(*) FILTER (answer = 'HOROZ') AS pred_horoz,
    count(*) FILTER (answer = 'SEKER') AS pred_seker,
    count(*) FILTER (answer = 'SIRA') AS pred_sira
FROM (
    SELECT eval_id, model_key, name, if(true_label = name, predicted_label, NULL) AS answer
    FROM (${test_predictions_by_class})
)
GROUP BY eval_id, model_key, name
