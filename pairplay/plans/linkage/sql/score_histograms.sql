SELECT score_index,
       (CASE WHEN score < 0 THEN -1 WHEN score > 1 THEN 10 WHEN score = 1 THEN 9
             ELSE floor(score * 10) END)::INTEGER AS bin_no,
       count(*) FILTER (matched) AS n_matched,
       count(*) FILTER (NOT matched) AS n_unmatched
FROM score_values
WHERE score IS NOT NULL
GROUP BY score_index, bin_no
