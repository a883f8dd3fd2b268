SELECT business_id, contact_id, surrogate_id, CAST(first_invoice_date AS DATE) AS first_invoice_date
FROM $union_branches
WHERE lead_id IS NULL
