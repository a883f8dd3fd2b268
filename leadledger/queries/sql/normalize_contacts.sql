SELECT
    business_id,
    id AS contact_id,
    lower(trim(email, ' ')) AS contact_email,
    lower(trim(name, ' ')) AS contact_name,
    lower(trim(first_name, ' ')) AS contact_first_name,
    lower(trim(last_name, ' ')) AS contact_last_name,
    nullif(regexp_replace(phone, '\D', '', 'g'), '') AS contact_phone,
    nullif(regexp_replace(mobile, '\D', '', 'g'), '') AS contact_mobile,
    length(contact_phone)::INT AS phone_length,
    length(contact_mobile)::INT AS mobile_length,
    created_at AS contact_created_at
FROM contacts
