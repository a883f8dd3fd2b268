FROM $contact_lead_history SEMI JOIN $largest_businesses USING (business_id)
UNION ALL BY NAME
FROM match_history ANTI JOIN $largest_businesses USING (business_id)
