SELECT user_id, artist_id, plays::DOUBLE AS rating FROM complete_plays
