SELECT * FROM raw_edges WHERE metaedge IN ('CtD', 'CpD')
