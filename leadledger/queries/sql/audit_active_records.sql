SELECT business_id, contact_id, lead_id, count(*) AS active_count
FROM $current_rows
GROUP BY ALL
HAVING active_count > 1
