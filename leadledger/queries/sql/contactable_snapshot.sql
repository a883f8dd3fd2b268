SELECT * FROM $contact_lead_snapshot
SEMI JOIN (SELECT business_id, id AS contact_id FROM $contactable_contacts) USING (business_id, contact_id)
