SELECT source, tender_id, n_rows FROM known_ids
