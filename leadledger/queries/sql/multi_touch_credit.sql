SELECT
    business_id,
    lead_type,
    count(*) FILTER (lead_order = 1) AS first_touch,
    count(*) FILTER (lead_order = touches) AS last_touch,
    sum(1 / touches) AS even_credit
FROM (
    SELECT *, count(*) OVER (PARTITION BY business_id, contact_id) AS touches
    FROM $pairs_in_detail
    WHERE lead_day <= first_invoice_date
)
GROUP BY ALL
