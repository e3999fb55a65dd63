SELECT pos, user_id, artist_id, plays::BIGINT AS plays
FROM play_counts
WHERE user_id IN (SELECT user_id FROM lookup_requests)
