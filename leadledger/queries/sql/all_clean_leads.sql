SELECT
    business_id,
    id AS lead_id,
    lower(trim(email, ' ')) AS lead_email,
    lower(trim(name, ' ')) AS lead_name,
    nullif(regexp_replace(phone, '\D', '', 'g'), '') AS lead_phone,
    length(lead_phone)::INT AS phone_length,
    type AS lead_type,
    created_at AS lead_created_at,
    (created_at AT TIME ZONE 'UTC')::DATE AS lead_day,
    deleted_at
FROM leads
