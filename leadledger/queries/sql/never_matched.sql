SELECT business_id, contact_id FROM $normalize_contacts EXCEPT FROM $ever_matched_contacts
