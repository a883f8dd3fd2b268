SELECT * FROM (
    SELECT DISTINCT ON (business_id, id) * EXCLUDE (change_id, changed_at, arrived_at)
    FROM (FROM leads UNION ALL BY NAME FROM lead_feed WHERE arrived_at <= TIMESTAMPTZ '2024-02-04 13:00:00+00')
    ORDER BY changed_at DESC NULLS LAST, change_id DESC
)
WHERE deleted_at IS NULL
