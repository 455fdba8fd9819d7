SELECT *, if(metaedge = 'CuG', 1, -1) AS sign FROM raw_edges WHERE metaedge IN ('CuG', 'CdG')
