SELECT business_id, contact_id FROM match_history GROUP BY ALL HAVING count(lead_id) NOT IN (0, count(*))
