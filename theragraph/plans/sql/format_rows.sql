SELECT * FROM named_degrees
