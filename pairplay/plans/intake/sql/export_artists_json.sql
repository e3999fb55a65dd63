SELECT artist_id, name FROM artist_names
