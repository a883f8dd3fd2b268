SELECT business_id, contact_id, lead_id, valid_from, matched FROM $flagged_history
