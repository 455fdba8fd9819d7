SELECT * FROM regulation_paths
