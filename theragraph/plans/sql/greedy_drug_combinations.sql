WITH open1 AS (
    SELECT DISTINCT disease_id, compound_id, gene_id FROM coded_disease_genes JOIN compound_genes USING (gene_id)
    WHERE disease_code || compound_code IN ('DuGCdG', 'DdGCuG')
),
pick1 AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY disease_id, compound_id) AS n FROM open1)
    QUALIFY rank() OVER (PARTITION BY disease_id ORDER BY n DESC, compound_id) = 1
),
open2 AS (SELECT * FROM open1 ANTI JOIN pick1 USING (disease_id, gene_id)),
pick2 AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY disease_id, compound_id) AS n FROM open2)
    QUALIFY rank() OVER (PARTITION BY disease_id ORDER BY n DESC, compound_id) = 1
),
open3 AS (SELECT * FROM open2 ANTI JOIN pick2 USING (disease_id, gene_id)),
pick3 AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY disease_id, compound_id) AS n FROM open3)
    QUALIFY rank() OVER (PARTITION BY disease_id ORDER BY n DESC, compound_id) = 1
)
SELECT disease_id, pick_no, compound_id, count(*) AS new_genes,
    (sum(count(*)) OVER (PARTITION BY disease_id ORDER BY pick_no))::BIGINT AS covered_genes
FROM (SELECT *, 1 AS pick_no FROM pick1 UNION ALL SELECT *, 2 FROM pick2 UNION ALL SELECT *, 3 FROM pick3)
GROUP BY disease_id, pick_no, compound_id
