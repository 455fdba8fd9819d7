SELECT compound_id, rank, coalesce(compound_name, compound_id) AS compound_name, gene_count, disease_count,
    compound_id || repeat(' ', 30 - length(compound_id)) || printf(' %8d %10d', gene_count, disease_count) AS line
FROM compound_degrees LEFT JOIN compounds USING (compound_id)
