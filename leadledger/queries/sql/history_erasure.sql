WITH marked AS (
    SELECT
        *,
        EXISTS (FROM contacts AS c WHERE c.business_id = h.business_id AND c.id = h.contact_id) AS has_contact,
        lead_id IS NULL OR EXISTS (FROM $live_leads AS l WHERE l.business_id = h.business_id AND l.id = h.lead_id)
            AS has_lead
    FROM match_history AS h
)
SELECT * EXCLUDE (has_contact, has_lead) REPLACE (
    if(has_contact, contact_email, NULL) AS contact_email,
    if(has_contact, contact_phone, NULL) AS contact_phone,
    if(has_contact, contact_mobile, NULL) AS contact_mobile,
    if(has_contact, contact_first_name, NULL) AS contact_first_name,
    if(has_contact, contact_last_name, NULL) AS contact_last_name,
    if(has_contact, contact_name, NULL) AS contact_name,
    if(has_lead, lead_email, NULL) AS lead_email,
    if(has_lead, lead_phone, NULL) AS lead_phone,
    if(has_lead, lead_name, NULL) AS lead_name
)
FROM marked
