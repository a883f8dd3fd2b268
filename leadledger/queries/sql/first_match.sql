SELECT business_id, contact_id, lead_id, lead_order = 1 AS contact_lead_first_match FROM $pairs_in_detail
