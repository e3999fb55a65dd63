-- The named artists with their alias target, their plays and the plain spelling of their name.
SELECT artist_id,
       name,
       canonical_id,
       coalesce(plays, 0)::BIGINT AS plays,
       regexp_replace(lower(nfc_normalize(name)), '[ \t]+', ' ', 'g') AS spelling
FROM artist_names
LEFT JOIN (SELECT artist_id, sum(plays) AS plays FROM complete_plays GROUP BY artist_id) USING (artist_id)
LEFT JOIN resolve_aliases ON alias_id = artist_id
WHERE name != ''
