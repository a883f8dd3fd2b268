SELECT
    business_id,
    date_trunc('month', started_at AT TIME ZONE 'UTC')::DATE AS start_month,
    count(*) AS contacts,
    count(matched_at) AS resolved,
    avg((epoch_us(matched_at) - epoch_us(started_at)) / 86400e6) AS mean_days
FROM (
    SELECT
        business_id, contact_id,
        min(valid_from) FILTER (lead_id IS NULL) AS started_at,
        min(valid_from) FILTER (matched) AS matched_at
    FROM $flagged_history
    GROUP BY ALL
)
WHERE started_at < coalesce(matched_at, 'infinity')
GROUP BY ALL
