SELECT least(id1, id2) AS low_id, greatest(id1, id2) AS high_id, pos, scores, matched
FROM dated_pairs
QUALIFY row_number() OVER (PARTITION BY low_id, high_id ORDER BY file_time DESC NULLS LAST, pos DESC) = 1
