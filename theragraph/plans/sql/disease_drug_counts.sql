SELECT target AS disease_id, count(DISTINCT source) AS drug_count,
    count(DISTINCT source) FILTER (metaedge = 'CtD') AS treating_count,
    count(DISTINCT source) FILTER (metaedge = 'CpD') AS palliating_count,
    treating_count + palliating_count - drug_count AS both_count
FROM compound_rows WHERE load_no = 0 AND metaedge IN ('CtD', 'CpD') GROUP BY target
