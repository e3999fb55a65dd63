SELECT (row_number() OVER (ORDER BY pos))::INTEGER AS place, * FROM ingest_pairs QUALIFY place <= 50
