WITH members AS (
    SELECT disease_id, disease_id AS id FROM diseases
    UNION SELECT disease_id, source FROM diseases JOIN graph_edges ON target = disease_id
    WHERE metaedge IN ('CtD', 'CpD')
    UNION SELECT disease_id, target FROM diseases JOIN graph_edges ON source = disease_id
    WHERE metaedge IN ('DuG', 'DdG', 'DaG', 'DlA')
)
SELECT s.disease_id, e.*
FROM graph_edges e JOIN members s ON s.id = source JOIN members t ON t.id = target AND t.disease_id = s.disease_id
