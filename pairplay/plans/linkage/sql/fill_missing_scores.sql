SELECT pos,
       [coalesce(x, 'NaN'::DOUBLE) FOR x IN pairs.scores] AS scores,
       (9 - list_count(pairs.scores))::INTEGER AS n_filled
FROM ingest_pairs AS pairs
