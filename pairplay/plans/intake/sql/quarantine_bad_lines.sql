SELECT *
FROM (SELECT 'pair_lines' AS source_table, pos, line, reason FROM judged_pair_lines
      UNION ALL SELECT 'play_lines', pos, line, reason FROM judged_play_lines
      UNION ALL SELECT 'artist_lines', pos, line, reason FROM judged_artist_lines
      UNION ALL SELECT 'alias_lines', pos, line, reason FROM judged_alias_lines)
WHERE reason IS NOT NULL
