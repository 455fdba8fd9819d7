SELECT * EXCLUDE (line) FROM named_degrees
