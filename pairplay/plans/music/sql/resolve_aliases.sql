SELECT alias_id, canonical_id
FROM ingest_aliases
QUALIFY row_number() OVER (PARTITION BY alias_id ORDER BY pos DESC) = 1
