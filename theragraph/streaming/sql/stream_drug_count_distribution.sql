SELECT drug_count, count(*) AS disease_count
FROM (SELECT count(DISTINCT source) AS drug_count FROM compound_rows WHERE metaedge IN ('CtD', 'CpD') GROUP BY target)
GROUP BY drug_count
