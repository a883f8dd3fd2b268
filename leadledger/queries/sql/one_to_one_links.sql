SELECT DISTINCT ON (business_id, lead_id)
    business_id, lead_id, contact_id, first_invoice_date,
    count(*) OVER (PARTITION BY business_id, lead_id) AS claimants
FROM $pairs_in_detail
WHERE lead_order = 1
ORDER BY first_invoice_date NULLS LAST, contact_id
