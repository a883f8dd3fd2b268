SELECT business_id, contact_id FROM $current_rows GROUP BY ALL HAVING count(lead_id) NOT IN (0, count(*))
