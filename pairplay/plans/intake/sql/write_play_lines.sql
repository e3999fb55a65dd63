SELECT user_id || ' ' || artist_id || ' ' || plays AS line FROM complete_plays
