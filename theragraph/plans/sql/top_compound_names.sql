SELECT rank::INT AS rank, coalesce(compound_name, compound_id) AS compound_name, gene_count
FROM compound_degrees LEFT JOIN compounds USING (compound_id)
WHERE rank <= 5
