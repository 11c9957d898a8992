SELECT * EXCLUDE (lot_id, copies) FROM (${dedup_train_rows})
