WITH shown AS (
    SELECT 'before' AS stage, business_id, valid_from, valid_to FROM match_history
    UNION ALL
    SELECT 'after', business_id, valid_from, valid_to FROM $contact_lead_history
)
SELECT
    business_id,
    stage,
    'attribution.current_history_'
        || if(regexp_full_match(business_id, '[a-z][a-z0-9_]{0,63}'), business_id, '0x' || sha256(business_id))
        AS output_name,
    count(valid_from) AS versions,
    count(valid_from) - count(valid_to) AS open_versions,
    max(valid_from) AS last_opened,
    max(valid_to) AS last_closed
FROM (SELECT id AS business_id, unnest(['before', 'after']) AS stage FROM businesses)
LEFT JOIN shown USING (business_id, stage)
GROUP BY business_id, stage
