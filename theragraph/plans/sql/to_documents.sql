SELECT disease_id,
    to_json({_id: disease_id, name: name, drugs: drugs, genes: genes, anatomies: anatomies})::VARCHAR AS document
FROM profiles
