WITH sizes AS (
    SELECT business_id, contacts * leads AS pairs
    FROM (SELECT business_id, count(*) AS contacts FROM contacts GROUP BY ALL)
    JOIN (SELECT business_id, count(*) AS leads FROM $live_leads GROUP BY ALL) USING (business_id)
)
SELECT * FROM (
    SELECT * EXCLUDE (contact_id, lead_id), count(*) AS pairs FROM $match_pairs GROUP BY ALL
    UNION ALL
    SELECT
        business_id, false, false, false, false,
        pairs - (SELECT count(*) FROM $match_pairs AS pair WHERE pair.business_id = sizes.business_id)
    FROM sizes
)
WHERE pairs > 0
