SELECT DISTINCT ON (business_id, id) * EXCLUDE (changed_at, arrived_at)
FROM (FROM leads UNION ALL BY NAME FROM lead_feed)
ORDER BY changed_at DESC NULLS LAST, change_id DESC
