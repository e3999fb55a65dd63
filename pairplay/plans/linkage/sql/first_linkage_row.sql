(SELECT 'parsed' AS kind, pos, line, id1, id2, scores, matched FROM dated_pairs ORDER BY pos LIMIT 1)
UNION ALL
(SELECT 'raw', pos, line, NULL, NULL, NULL, NULL FROM pair_lines ORDER BY pos LIMIT 1)
