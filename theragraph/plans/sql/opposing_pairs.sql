SELECT anatomy_id, compound_id, gene_id, if(anatomy_code = 'AuG', 1, -1) AS anatomy_sign
FROM anatomy_genes JOIN compound_genes USING (gene_id)
WHERE compound_code = if(anatomy_code = 'AuG', 'CdG', 'CuG')
