SELECT disease_id, name, drugs, genes, anatomies FROM profiles
