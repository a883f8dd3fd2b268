-- Every contact against every lead of its business, deleted or not, with both records.
-- Two numbers fit if they end alike for the length of the shorter, less one for a contact number in national form.
SELECT *
FROM (
    SELECT
        contact.* EXCLUDE (phone_length, mobile_length),
        lead.* EXCLUDE (business_id, phone_length),
        least(contact.phone_length, lead.phone_length) AS phone_overlap,
        least(contact.mobile_length, lead.phone_length) AS mobile_overlap,
        phone_overlap - starts_with(contact_phone, '04')::INT AS phone_digits,
        mobile_overlap - starts_with(contact_mobile, '04')::INT AS mobile_digits,
        (lead_email <> '' AND lead_email = contact_email) IS TRUE AS contact_email_match,
        (phone_overlap >= 5 AND right(contact_phone, phone_digits) = right(lead_phone, phone_digits))
            IS TRUE AS contact_phone_match,
        (mobile_overlap >= 5 AND right(contact_mobile, mobile_digits) = right(lead_phone, mobile_digits))
            IS TRUE AS contact_mobile_match,
        (lead_name <> '' AND lead_name IN (contact_name, contact_first_name || ' ' || contact_last_name))
            IS TRUE AS contact_name_match
    FROM $normalize_contacts AS contact JOIN $all_clean_leads AS lead USING (business_id)
)
WHERE true IN (contact_email_match, contact_phone_match, contact_mobile_match, contact_name_match)
