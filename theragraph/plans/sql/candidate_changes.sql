WITH nodes AS (SELECT DISTINCT id, kind FROM node_rows),
edges AS (
    SELECT DISTINCT source, metaedge, target, s.kind || '>' || t.kind AS ends
    FROM edge_rows JOIN nodes s ON s.id = source JOIN nodes t ON t.id = target
),
latest AS (
    SELECT d.source AS disease_id, c.source AS compound_id
    FROM edges d JOIN edges a ON a.source = d.target JOIN edges c ON c.target = a.target
    WHERE d.ends = 'Disease>Anatomy' AND a.ends = 'Anatomy>Gene' AND c.ends = 'Compound>Gene'
        AND d.metaedge = 'DlA' AND a.metaedge || c.metaedge IN ('AuGCdG', 'AdGCuG') AND a.metaedge IN ('AuG', 'AdG')
    EXCEPT SELECT target, source FROM edges WHERE metaedge IN ('CtD', 'CpD')
)
SELECT disease_id, compound_id, 'gained' AS status FROM latest ANTI JOIN candidates USING (disease_id, compound_id)
UNION ALL
SELECT disease_id, compound_id, 'lost' FROM candidates ANTI JOIN latest USING (disease_id, compound_id)
