WITH members AS (SELECT *, count(*) OVER (PARTITION BY disease_id) AS size FROM genes_of_diseases),
peers AS (
    SELECT a.disease_id, b.disease_id AS peer, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM members a JOIN members b USING (gene_id) WHERE a.disease_id <> b.disease_id
    GROUP BY 1, 2, a.size, b.size HAVING count(*) >= 3 AND 10 * count(*) >= a.size + b.size - count(*)
),
offers AS (
    SELECT p.disease_id, compound_id, count(*) AS supporting_diseases, sum(similarity) AS score
    FROM peers p JOIN treatments t ON t.disease_id = peer GROUP BY ALL
)
SELECT * FROM offers ANTI JOIN treatments USING (disease_id, compound_id)
