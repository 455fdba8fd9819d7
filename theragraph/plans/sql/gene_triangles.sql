WITH linked AS (SELECT src AS gene_id, count(*) AS n FROM interactions GROUP BY src),
closed AS (
    SELECT a.src AS gene_id, count(*) AS t
    FROM interactions a
    JOIN interactions b ON b.src = a.src AND a.dst < b.dst
    JOIN interactions c ON c.src = a.dst AND c.dst = b.dst
    GROUP BY a.src
)
SELECT gene_id, coalesce(n, 0) AS degree, coalesce(t, 0) AS triangles, coalesce(t / (n * (n - 1) / 2), 0) AS clustering
FROM genes LEFT JOIN linked USING (gene_id) LEFT JOIN closed USING (gene_id)
