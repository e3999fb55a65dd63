-- The complete play counts summed per user and artist, without aliases.
SELECT user_id, artist_id, sum(plays)::BIGINT AS plays FROM complete_plays GROUP BY user_id, artist_id
