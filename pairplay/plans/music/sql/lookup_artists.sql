SELECT DISTINCT request_id, artist_id, name IS NOT NULL AS found, name
FROM lookup_requests
LEFT JOIN artist_names USING (artist_id)
WHERE artist_id IS NOT NULL
