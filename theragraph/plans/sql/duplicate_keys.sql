SELECT label, id, count(*) AS row_count, count(DISTINCT name) AS name_count,
    min(ord) AS first_ord, max(ord) AS last_ord, last(name ORDER BY ord) AS kept_name
FROM node_rows WHERE load_no = 0 GROUP BY label, id HAVING count(*) > 1
