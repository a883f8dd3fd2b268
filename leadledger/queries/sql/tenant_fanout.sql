SELECT
    id AS business_id,
    'attribution.contact_lead_history_' || if(regexp_full_match(id, '[a-z][a-z0-9_]{0,63}'), id, '0x' || sha256(id))
        AS output_name,
    count(valid_from) AS versions,
    count(valid_from) - count(valid_to) AS open_versions,
    count(DISTINCT contact_id) AS contacts,
    max(valid_from) AS last_opened
FROM businesses LEFT JOIN match_history ON id = match_history.business_id
GROUP BY id
