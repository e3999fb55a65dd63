SELECT pos, file_name, id1, id2, scores, matched FROM dated_pairs
