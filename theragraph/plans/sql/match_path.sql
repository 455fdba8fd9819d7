SELECT * FROM body_sites JOIN anatomy_genes USING (anatomy_id)
