SELECT file_time::DATE AS play_day, artist_id, count(*) AS n_lines, sum(plays)::BIGINT AS plays
FROM ingest_plays
JOIN play_lines USING (pos)
WHERE file_time IS NOT NULL
GROUP BY play_day, artist_id
