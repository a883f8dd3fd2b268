WITH steps AS (
    SELECT *, coalesce(lead_type, '(none)') AS step
    FROM $pairs_in_detail
    WHERE lead_day <= coalesce(first_invoice_date, 'infinity')
    QUALIFY step IS DISTINCT FROM lag(step) OVER (PARTITION BY business_id, contact_id ORDER BY lead_order)
)
SELECT business_id, path, count(*) AS contacts, count(first_invoice_date) AS buyers
FROM (
    SELECT business_id, contact_id, first_invoice_date, string_agg(step, ' > ' ORDER BY lead_order) AS path
    FROM steps
    GROUP BY ALL
)
GROUP BY ALL
