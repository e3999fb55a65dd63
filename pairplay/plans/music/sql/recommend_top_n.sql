SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id))::INTEGER AS place,
       artist_id,
       score
FROM model_scores
QUALIFY place <= 10
