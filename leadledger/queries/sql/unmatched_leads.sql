SELECT
    business_id, lead_id, lead_type, lead_created_at,
    CASE
        WHEN business_id NOT IN (SELECT business_id FROM contacts) THEN 'no_contacts'
        WHEN lead_email <> '' OR lead_name <> '' OR phone_length >= 5 THEN 'no_match'
        ELSE 'no_identifier'
    END AS reason
FROM $normalize_leads ANTI JOIN $match_pairs USING (business_id, lead_id)
