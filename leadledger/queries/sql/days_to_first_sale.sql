SELECT
    business_id,
    lead_type,
    len(waits) AS contacts,
    list_avg(waits) AS mean_days,
    waits[(len(waits) + 1) // 2]::INT AS median_days,
    waits[(9 * len(waits) + 9) // 10]::INT AS p90_days
FROM (
    SELECT business_id, lead_type, list_sort(list(first_invoice_date - lead_day)) AS waits
    FROM $pairs_in_detail
    WHERE lead_order = 1 AND first_invoice_date >= lead_day
    GROUP BY ALL
)
