WITH marked AS (
    SELECT
        *,
        coalesce(valid_to, 'infinity') AS ends,
        contact_email_match OR contact_phone_match OR contact_mobile_match OR contact_name_match AS matches
    FROM match_history
)
SELECT
    * EXCLUDE (ends, matches),
    CASE
        WHEN valid_to IS NULL THEN 'open'
        WHEN valid_to > TIMESTAMPTZ '2023-02-01 13:00:00+00' THEN 'recent'
        WHEN matches AND ends = max(ends) FILTER (matches) OVER (PARTITION BY business_id, contact_id, lead_id)
            THEN 'pair_evidence'
        WHEN contact_lead_first_match
            AND ends = max(ends) FILTER (contact_lead_first_match) OVER (PARTITION BY business_id, contact_id)
            THEN 'first_match_evidence'
        ELSE 'remove'
    END AS decision
FROM marked
