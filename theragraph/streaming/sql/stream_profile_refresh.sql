SELECT disease_id, name, drugs, genes, anatomies FROM edition_profiles WHERE all_edges AND NOT all_nodes
