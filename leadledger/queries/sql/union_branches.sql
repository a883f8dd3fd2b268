FROM $contact_lead_snapshot WHERE lead_id IS NOT NULL
UNION ALL BY NAME
FROM $contact_lead_snapshot ANTI JOIN $ever_matched_contacts USING (business_id, contact_id) WHERE lead_id IS NULL
UNION ALL BY NAME
SELECT
    contact.* EXCLUDE (phone_length, mobile_length, contact_created_at),
    lead.* EXCLUDE (business_id, phone_length, lead_created_at),
    md5(concat(business_id, '|', contact_id, '|', lead_id)) AS surrogate_id,
    CAST(first_invoice_date AS VARCHAR) AS first_invoice_date,
    false AS contact_lead_first_match,
    false AS contact_email_match,
    false AS contact_phone_match,
    false AS contact_mobile_match,
    false AS contact_name_match
FROM $carry_forward
JOIN $normalize_contacts AS contact USING (business_id, contact_id)
JOIN $normalize_leads AS lead USING (business_id, lead_id)
LEFT JOIN $first_invoice_dates USING (business_id, contact_id)
