SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_id))::INTEGER AS place,
       artist_id,
       plays
FROM play_totals
QUALIFY place <= 5
