SELECT pos,
       list(coalesce(CASE WHEN min_score < max_score THEN (score - mean) / stdev END, 0)
            ORDER BY score_index) AS z_scores,
       matched
FROM score_values
JOIN profile_linkage_files USING (score_index)
GROUP BY pos, matched
