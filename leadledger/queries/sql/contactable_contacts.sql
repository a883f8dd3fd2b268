SELECT * FROM contacts WHERE coalesce(email, phone, mobile) IS NOT NULL
