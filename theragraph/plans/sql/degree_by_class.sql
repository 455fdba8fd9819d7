SELECT * EXCLUDE (rank) FROM compound_degrees
