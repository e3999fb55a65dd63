SELECT artist_id,
       (row_number() OVER (PARTITION BY artist_id ORDER BY score DESC, user_id))::INTEGER AS place,
       user_id,
       score
FROM model_scores
ANTI JOIN play_totals USING (user_id, artist_id)
QUALIFY place <= 10
