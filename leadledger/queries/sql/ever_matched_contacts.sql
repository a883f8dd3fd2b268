SELECT DISTINCT business_id, contact_id FROM match_history WHERE contact_lead_first_match
