SELECT artist_id,
       name,
       first_value(artist_id) OVER (PARTITION BY spelling ORDER BY plays DESC, artist_id) AS suggested_id,
       count(*) OVER (PARTITION BY spelling) AS group_size
FROM spelled_artists
WHERE canonical_id IS NULL
QUALIFY artist_id != suggested_id
