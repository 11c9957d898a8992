SELECT * FROM (${scan_predictions})
