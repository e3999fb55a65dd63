-- One row per pair and score.
SELECT pos, file_name, matched, i::INTEGER AS score_index, scores[i + 1] AS score
FROM dated_pairs, range(9) AS indexes(i)
