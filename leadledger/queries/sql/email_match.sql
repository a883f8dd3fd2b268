SELECT business_id, contact_id, lead_id FROM $match_pairs WHERE contact_email_match
