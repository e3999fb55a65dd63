SELECT (SELECT count(*) FROM pair_lines) AS n_lines,
       (SELECT count(*) FROM pair_lines WHERE contains(line, 'id_1')) AS n_headers,
       count(*) - count(reason) AS n_pairs,
       count(reason) AS n_malformed
FROM judged_pair_lines
