WITH merged AS (SELECT label, id, last(name ORDER BY load_no, ord) AS name FROM node_rows GROUP BY label, id)
SELECT m.label, m.id, m.name, g.name AS old_name,
    if(g.id IS NULL, 'inserted', if(m.name IS DISTINCT FROM g.name, 'renamed', 'unchanged')) AS action
FROM merged m LEFT JOIN graph_nodes g ON g.label = m.label AND g.id = m.id
