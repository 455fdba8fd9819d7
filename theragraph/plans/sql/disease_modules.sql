WITH RECURSIVE smallest(disease_id, gene_id, module_id) USING KEY (disease_id, gene_id) AS (
    SELECT disease_id, gene_id, gene_id FROM genes_of_diseases
    UNION ALL
    SELECT s.disease_id, dst, min(s.module_id)
    FROM smallest s
    JOIN interactions ON src = s.gene_id
    JOIN recurring.smallest r ON r.disease_id = s.disease_id AND r.gene_id = dst
    WHERE s.module_id < r.module_id GROUP BY s.disease_id, dst
)
SELECT *, count(*) OVER (PARTITION BY disease_id, module_id) AS module_size FROM smallest
