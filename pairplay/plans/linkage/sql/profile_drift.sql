SELECT file_name,
       score_index,
       part.n_present + part.n_missing AS n_pairs,
       part.n_missing / (part.n_present + part.n_missing) AS missing_share,
       whole.n_missing / whole.n_pairs AS overall_missing_share,
       CASE WHEN whole.min_score < whole.max_score THEN (part.mean - whole.mean) / whole.stdev END AS mean_shift
FROM profile_by_file AS part
JOIN profile_linkage_files AS whole USING (score_index)
