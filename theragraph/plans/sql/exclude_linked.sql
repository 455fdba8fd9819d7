SELECT DISTINCT disease_id, compound_id, gene_id, if(anatomy_code = 'AuG', 1, -1) AS sign
FROM regulation_paths WHERE opposing AND NOT known_drug
