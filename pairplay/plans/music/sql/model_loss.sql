SELECT *, fit_error + penalty AS loss
FROM (SELECT count(*) FILTER (plays > 0) AS n_positive,
             coalesce(sum(CASE WHEN plays > 0 THEN (1 + plays) * pow(1 - score, 2)
                               ELSE pow(score, 2) END), 0) AS fit_error
      FROM model_scores
      LEFT JOIN play_totals USING (user_id, artist_id)),
     (SELECT 0.01::DOUBLE * coalesce(sum(list_dot_product(x.features, x.features)
                                         + list_dot_product(y.features, y.features)), 0) AS penalty
      FROM play_totals
      JOIN user_factors AS x USING (user_id)
      JOIN artist_factors AS y USING (artist_id)
      WHERE plays > 0)
