SELECT
    business_id, contact_id, lead_id,
    bool_or(contact_email_match) IS TRUE AS once_email,
    bool_or(contact_phone_match) IS TRUE AS once_phone,
    bool_or(contact_mobile_match) IS TRUE AS once_mobile,
    bool_or(contact_name_match) IS TRUE AS once_name,
    min(valid_from) AS first_matched_at
FROM $flagged_history
SEMI JOIN $normalize_contacts USING (business_id, contact_id)
SEMI JOIN $normalize_leads USING (business_id, lead_id)
ANTI JOIN $match_pairs USING (business_id, contact_id, lead_id)
WHERE matched
GROUP BY business_id, contact_id, lead_id
