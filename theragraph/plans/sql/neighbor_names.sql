SELECT * FROM profile_names
