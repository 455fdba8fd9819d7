SELECT disease_id, compound_id, compound_name, place AS position FROM candidates
