SELECT alias_id,
       canonical_id,
       (SELECT count(DISTINCT canonical_id) FROM ingest_aliases WHERE alias_id = entry.alias_id) AS n_targets,
       alias_id = canonical_id AS is_self,
       canonical_id IN (SELECT alias_id FROM resolve_aliases WHERE alias_id != canonical_id) AS is_chained,
       canonical_id IN (SELECT artist_id FROM ingest_artists) AS target_listed,
       (SELECT coalesce(sum(plays), 0)::BIGINT FROM complete_plays WHERE artist_id = entry.alias_id) AS plays_affected
FROM resolve_aliases AS entry
