SELECT pos, user_id, artist_id, plays::BIGINT AS plays, name FROM play_counts LEFT JOIN artist_names USING (artist_id)
