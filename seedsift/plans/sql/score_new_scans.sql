SELECT * EXCLUDE (scanned_at) FROM (${scan_predictions})
