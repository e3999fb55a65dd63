SELECT user_id, coalesce(canonical_id, played.artist_id) AS artist_id, sum(plays)::BIGINT AS plays
FROM ingest_plays AS played
LEFT JOIN resolve_aliases ON alias_id = played.artist_id
GROUP BY 1, 2
