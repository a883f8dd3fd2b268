SELECT * EXCLUDE (valid_from, valid_to) FROM match_history WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (phone_length, mobile_length, contact_created_at) FROM $normalize_contacts
