SELECT id, count(*) AS mention_estimate, (sum(count(*)) OVER ())::BIGINT AS total_mentions
FROM (SELECT unnest([source, target]) AS id FROM raw_edges) WHERE id IS NOT NULL
GROUP BY id QUALIFY 1000 * mention_estimate >= total_mentions
