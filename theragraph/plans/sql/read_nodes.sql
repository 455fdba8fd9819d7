SELECT file_name, id, name, kind FROM file_nodes
