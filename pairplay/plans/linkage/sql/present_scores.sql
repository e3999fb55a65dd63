SELECT pos, id1, id2, scores[1] AS score, matched FROM ingest_pairs WHERE scores[1] IS NOT NULL
