SELECT * FROM body_sites
