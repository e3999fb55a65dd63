SELECT * EXCLUDE (n_pairs), (SELECT count(DISTINCT file_name) FROM dated_pairs) AS n_files
FROM profile_linkage_files
