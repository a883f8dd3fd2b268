SELECT
    business_id,
    contact_id,
    bool_or(contact_email_match) IS TRUE AS contact_email_match,
    bool_or(contact_phone_match) IS TRUE AS contact_phone_match,
    bool_or(contact_mobile_match) IS TRUE AS contact_mobile_match,
    bool_or(contact_name_match) IS TRUE AS contact_name_match,
    count(lead_id) > 0 AS contact_any_match
FROM $normalize_contacts LEFT JOIN $match_pairs USING (business_id, contact_id)
GROUP BY business_id, contact_id
