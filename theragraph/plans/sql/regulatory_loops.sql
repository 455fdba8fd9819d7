WITH RECURSIVE reach AS (
    SELECT src, dst FROM gene_control
    UNION
    SELECT r.src, c.dst FROM reach r JOIN gene_control c ON c.src = r.dst
)
SELECT a.src AS gene_id, min(a.dst) AS loop_id, count(*) AS loop_size
FROM reach a JOIN reach b ON b.src = a.dst AND b.dst = a.src GROUP BY a.src
