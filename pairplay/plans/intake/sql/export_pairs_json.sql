SELECT id1, id2, scores, matched FROM ingest_pairs
