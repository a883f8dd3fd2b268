SELECT business_id FROM contacts GROUP BY ALL ORDER BY count(*) DESC, business_id LIMIT 2
