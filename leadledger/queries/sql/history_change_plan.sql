SELECT
    business_id, contact_id, lead_id,
    CASE
        WHEN count(*) FILTER (change = 'added') = count(*) THEN 'insert'
        WHEN count(*) FILTER (change = 'closed') = count(*) THEN 'delete'
        ELSE 'update'
    END AS action,
    count(*) FILTER (change = 'closed') AS rows_closed,
    bool_or(change = 'added') AS row_added
FROM $merged_history
WHERE valid_to IS NULL OR change = 'closed'
GROUP BY business_id, contact_id, lead_id
HAVING count(change) > 0
