SELECT (row_number() OVER (ORDER BY pos))::INTEGER AS place, pos, line FROM pair_lines QUALIFY place <= 100
