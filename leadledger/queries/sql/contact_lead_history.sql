WITH blocked AS (
    SELECT business_id
    FROM $merged_history
    WHERE valid_to IS NULL
    GROUP BY business_id, contact_id
    HAVING count(*) > greatest(count(DISTINCT lead_id), 1)
)
SELECT * EXCLUDE (change) FROM $merged_history ANTI JOIN blocked USING (business_id)
UNION ALL BY NAME
FROM match_history SEMI JOIN blocked USING (business_id)
