SELECT source_table,
       file_name,
       count(*) AS n_lines,
       count(*) FILTER (is_header) AS n_headers,
       count(*) FILTER (NOT is_header AND reason IS NULL) AS n_rows,
       count(reason) AS n_rejects,
       count(reason) / count(*) AS reject_share
FROM (SELECT 'pair_lines' AS source_table, file_name, false AS is_header, reason FROM judged_pair_lines
      UNION ALL SELECT 'pair_lines', file_name, true, NULL FROM pair_lines WHERE contains(line, 'id_1')
      UNION ALL SELECT 'play_lines', file_name, false, reason FROM judged_play_lines)
GROUP BY source_table, file_name
