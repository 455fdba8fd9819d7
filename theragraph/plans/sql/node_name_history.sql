WITH per_load AS (SELECT label, id, load_no, last(name ORDER BY ord) AS name FROM node_rows GROUP BY ALL),
versions AS (
    SELECT * FROM per_load
    WINDOW history AS (PARTITION BY label, id ORDER BY load_no)
    QUALIFY row_number() OVER history = 1 OR name IS DISTINCT FROM lag(name) OVER history
)
SELECT label, id, load_no AS from_load, lead(load_no) OVER (PARTITION BY label, id ORDER BY load_no) AS to_load, name
FROM versions
