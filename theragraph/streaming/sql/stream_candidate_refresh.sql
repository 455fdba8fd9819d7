WITH edges AS (
    SELECT DISTINCT source, metaedge, target, s.kind || '>' || t.kind AS ends
    FROM edge_rows JOIN kinds s ON s.id = source JOIN kinds t ON t.id = target
)
SELECT d.source AS disease_id, c.source AS compound_id, count(DISTINCT c.target) AS opposing_genes
FROM edges d
JOIN edges a ON a.source = d.target
JOIN edges c ON c.target = a.target
ANTI JOIN edges t ON t.source = c.source AND t.target = d.source AND t.metaedge IN ('CtD', 'CpD')
WHERE d.ends = 'Disease>Anatomy' AND a.ends = 'Anatomy>Gene' AND c.ends = 'Compound>Gene'
    AND d.metaedge = 'DlA' AND a.metaedge || c.metaedge IN ('AuGCdG', 'AdGCuG') AND a.metaedge IN ('AuG', 'AdG')
GROUP BY ALL
