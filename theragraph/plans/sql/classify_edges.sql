SELECT * FROM profile_rows
