SELECT source, metaedge, target, min(ord) AS ord FROM raw_edges GROUP BY ALL
