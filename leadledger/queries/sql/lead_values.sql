SELECT * FROM (
    SELECT
        business_id, lead_id, lead_created_at,
        unnest(['email', 'name', 'number']) AS kind,
        unnest([lead_email, lead_name, lead_phone]) AS value
    FROM $normalize_leads
)
WHERE length(value) >= if(kind = 'number', 5, 1)
