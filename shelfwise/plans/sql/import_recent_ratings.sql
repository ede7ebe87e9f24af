SELECT * FROM list_store_entries
