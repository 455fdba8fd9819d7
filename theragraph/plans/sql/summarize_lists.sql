SELECT * FROM profile_texts
