-- The first name listed for each artist.
SELECT artist_id, name FROM ingest_artists QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY pos) = 1
