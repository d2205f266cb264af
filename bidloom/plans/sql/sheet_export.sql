SELECT * EXCLUDE (row_id, n_copies) FROM store_dedup
