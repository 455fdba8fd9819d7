SELECT ord, if(edge_class = 'drugs', target, source) AS anchor, id, name, metaedge AS relation
FROM profile_rows JOIN entities ON id = if(edge_class = 'drugs', source, target)
