WITH members AS (
    SELECT
        business_id, contact_id, lead_type, date_trunc('month', first_invoice_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY business_id, lead_type, cohort_month) AS cohort_size
    FROM $pairs_in_detail
    WHERE lead_order = 1 AND first_invoice_date IS NOT NULL
)
SELECT
    business_id, lead_type, cohort_month, date_diff('month', cohort_month, date)::INT AS months_since, cohort_size,
    count(DISTINCT contact_id) AS active_contacts,
    count(*) AS invoices
FROM members JOIN $sales USING (business_id, contact_id)
WHERE date IS NOT NULL
GROUP BY ALL
