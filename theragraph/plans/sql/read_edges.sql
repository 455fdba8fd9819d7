SELECT file_name, source, metaedge, target FROM file_edges
