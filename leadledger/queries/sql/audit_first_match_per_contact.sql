SELECT
    business_id,
    contact_id,
    count(*) FILTER (contact_lead_first_match) AS first_rows,
    count(DISTINCT lead_id) FILTER (contact_lead_first_match) AS first_leads,
    count(*) FILTER (matched) AS matching_rows
FROM $flagged_history
WHERE valid_to IS NULL
GROUP BY ALL
HAVING first_rows <> if(matching_rows > 0, 1, 0)
