SELECT
    business_id, contact_id, lead_id,
    contact_email_match, contact_phone_match, contact_mobile_match, contact_name_match
FROM $pairs_with_any_lead
WHERE deleted_at IS NULL
