SELECT rank::INT AS rank, compound_id, gene_count, disease_count FROM compound_degrees WHERE rank <= 5
