SELECT make_timestamp(epoch_us(curated_at))::DATE AS curated_on, metaedge,
    count(*) AS row_count, count(DISTINCT (source, target)) AS edge_count, max(load_no) AS last_load
FROM edge_updates WHERE curated_at IS NOT NULL AND source || metaedge || target IS NOT NULL GROUP BY ALL
