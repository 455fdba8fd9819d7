WITH verdicts AS (
    SELECT disease_id, compound_id, count(*) FILTER (verdict = 1) AS in_favour,
        count(*) FILTER (verdict = 0) AS against, count(*) FILTER (verdict IS NULL) AS pending,
        last(verdict ORDER BY opened_at, review_id) FILTER (verdict IN (0, 1)) AS latest_verdict
    FROM pair_reviews WHERE disease_id IS NOT NULL AND compound_id IS NOT NULL GROUP BY ALL
)
SELECT *, [disease_id, compound_id] IN (SELECT [disease_id, compound_id] FROM candidates) AS is_candidate,
    [disease_id, compound_id] IN (
        SELECT [target, source] FROM raw_edges WHERE metaedge IN ('CtD', 'CpD') AND source || target IS NOT NULL
    ) AS known_drug
FROM verdicts
