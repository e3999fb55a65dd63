SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY pos) AS line_no, line FROM pair_lines
