SELECT disease_id, name, len(drugs) AS drug_count, len(genes) AS gene_count, len(anatomies) AS anatomy_count,
    to_json({_id: disease_id, name: name, drugs: drugs, genes: genes, anatomies: anatomies})::VARCHAR AS document
FROM profiles
