-- Either class is padded with five pairs, spread over the twelve levels like all pairs and one more per level.
WITH counted AS (SELECT score_index,
                        (CASE WHEN score IS NULL THEN 11
                              ELSE floor(least(greatest(score, 0), 1) * 10) END)::INTEGER AS level,
                        count(*) FILTER (matched) AS n_matched,
                        count(*) FILTER (NOT matched) AS n_unmatched,
                        5 * (count(*) + 1) / ((SELECT count(*) FROM ingest_pairs) + 12) AS padding
                 FROM score_values
                 GROUP BY score_index, level)
SELECT * EXCLUDE (padding),
       ln((n_matched + padding) / (sum(n_matched) OVER (PARTITION BY score_index) + 5))
           - ln((n_unmatched + padding) / (sum(n_unmatched) OVER (PARTITION BY score_index) + 5)) AS weight
FROM counted
