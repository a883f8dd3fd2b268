SELECT DISTINCT * FROM (
    SELECT
        business_id,
        contact_id,
        unnest(['email', 'name', 'name', 'number', 'number']) AS kind,
        unnest([
            contact_email, contact_name, contact_first_name || ' ' || contact_last_name, contact_phone, contact_mobile
        ]) AS value
    FROM $normalize_contacts
)
WHERE length(value) >= if(kind = 'number', 5, 1)
