SELECT business_id, contact_id, lead_id, field, contact_number, lead_phone
FROM $matching_numbers
WHERE ends_with(contact_number, lead_phone) OR ends_with(lead_phone, contact_number)
