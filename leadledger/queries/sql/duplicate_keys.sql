SELECT change_id, count(*) AS deliveries FROM lead_feed GROUP BY ALL HAVING deliveries > 1
