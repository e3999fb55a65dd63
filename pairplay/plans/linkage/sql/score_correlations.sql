SELECT i::INTEGER AS index_a, j::INTEGER AS index_b, coalesce(n_both, 0) AS n_both, correlation
FROM range(9) AS firsts(i)
JOIN range(9) AS seconds(j) ON i < j
LEFT JOIN (SELECT a.score_index AS i,
                  b.score_index AS j,
                  count(*) AS n_both,
                  CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
                       THEN corr(a.score, b.score) END AS correlation
           FROM score_values AS a
           JOIN score_values AS b USING (pos)
           WHERE a.score IS NOT NULL AND b.score IS NOT NULL
           GROUP BY ALL) USING (i, j)
