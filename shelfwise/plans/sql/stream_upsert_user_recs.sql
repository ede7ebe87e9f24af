SELECT * FROM saved_entries
