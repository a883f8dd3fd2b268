SELECT
    business_id,
    contact_id,
    count(*) AS pairs,
    count(*) FILTER (contact_email_match) AS email_pairs,
    count(*) FILTER (contact_phone_match) AS phone_pairs,
    count(*) FILTER (contact_mobile_match) AS mobile_pairs,
    count(*) FILTER (contact_name_match) AS name_pairs
FROM $normalize_contacts
JOIN $normalize_leads USING (business_id)
LEFT JOIN $match_pairs USING (business_id, contact_id, lead_id)
GROUP BY business_id, contact_id
