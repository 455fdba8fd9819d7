SELECT compound_id, gene_count, disease_count FROM compound_degrees
