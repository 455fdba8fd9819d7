SELECT id, if(contains(id, '::'), split_part(id, '::', 1), NULL) AS prefix_kind,
    last(kind ORDER BY ord) AS last_kind, list_sort(list(DISTINCT label)) AS labels
FROM node_rows WHERE load_no = 0
GROUP BY id HAVING count(DISTINCT label) > 1 OR prefix_kind IS DISTINCT FROM last_kind
