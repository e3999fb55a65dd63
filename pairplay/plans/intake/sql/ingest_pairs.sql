SELECT pos, id1, id2, scores, matched FROM dated_pairs
