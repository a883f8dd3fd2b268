SELECT business_id, contact_id, lead_id, field, contact_number, lead_phone
FROM $matching_numbers
WHERE starts_with(contact_number, '04')
