SELECT score_index,
       count(score) FILTER (matched) AS n_matched,
       count(*) FILTER (matched AND score IS NULL) AS missing_matched,
       avg(score) FILTER (matched) AS mean_matched,
       count(score) FILTER (NOT matched) AS n_unmatched,
       count(*) FILTER (NOT matched AND score IS NULL) AS missing_unmatched,
       avg(score) FILTER (NOT matched) AS mean_unmatched,
       mean_matched - mean_unmatched AS mean_gap
FROM score_values
GROUP BY score_index
