SELECT DISTINCT ON (prediction_id) * FROM predictions
