SELECT business_id, contact_id, lead_id, count(*) FILTER (contact_lead_first_match) AS active_count
FROM $current_rows
GROUP BY ALL
HAVING active_count > 1
