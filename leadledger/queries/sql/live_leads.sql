SELECT * FROM leads WHERE deleted_at IS NULL
