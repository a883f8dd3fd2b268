SELECT * FROM contact_extracts
