SELECT
    *,
    row_number() OVER (PARTITION BY business_id, contact_id ORDER BY lead_created_at NULLS LAST, lead_id) AS lead_order
FROM $pairs_with_any_lead LEFT JOIN $first_invoice_dates USING (business_id, contact_id)
WHERE deleted_at IS NULL
