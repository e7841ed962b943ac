SELECT * FROM stored_identifies
