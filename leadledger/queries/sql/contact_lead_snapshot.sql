SELECT
    business_id, contact_id, lead_id, lead_type,
    md5(concat(business_id, '|', contact_id, '|', lead_id)) AS surrogate_id,
    contact_email, contact_phone, contact_mobile, contact_first_name, contact_last_name, contact_name,
    lead_email, lead_phone, lead_name,
    CAST(first_invoice_date AS VARCHAR) AS first_invoice_date,
    lead_order = 1 AS contact_lead_first_match,
    contact_email_match, contact_phone_match, contact_mobile_match, contact_name_match
FROM (
    FROM $pairs_in_detail
    UNION ALL BY NAME
    FROM $normalize_contacts
    LEFT JOIN $first_invoice_dates USING (business_id, contact_id)
    ANTI JOIN $pairs_in_detail USING (business_id, contact_id)
    SEMI JOIN $live_leads USING (business_id)
)
