SELECT
    business_id, contact_id, valid_from AS changed_at, lead_id,
    lag(lead_id) OVER (PARTITION BY business_id, contact_id ORDER BY valid_from, lead_id) AS previous_lead_id
FROM (
    SELECT DISTINCT business_id, contact_id, lead_id, valid_from
    FROM match_history
    WHERE contact_lead_first_match AND lead_id IS NOT NULL
)
QUALIFY lead_id <> previous_lead_id
