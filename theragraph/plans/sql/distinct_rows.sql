SELECT DISTINCT source, metaedge, target FROM raw_edges
