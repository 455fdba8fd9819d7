SELECT ord, metaedge, edge_class,
    if(edge_class = 'drugs', target, source) AS anchor, if(edge_class = 'drugs', source, target) AS neighbor
FROM profile_rows
