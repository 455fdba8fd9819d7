SELECT label, id, last(name ORDER BY load_no, ord) AS name, max(load_no) AS last_load FROM node_rows GROUP BY ALL
