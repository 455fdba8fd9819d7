SELECT disease_id AS anchor, drugs, genes, anatomies FROM profiles WHERE len(drugs) + len(genes) + len(anatomies) > 0
