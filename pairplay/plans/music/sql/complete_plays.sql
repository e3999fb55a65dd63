-- The play counts without any null.
SELECT pos, user_id, artist_id, plays::BIGINT AS plays
FROM play_counts
WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND plays IS NOT NULL
