SELECT business_id, contact_id, first_invoice_date
FROM $normalize_contacts LEFT JOIN $first_invoice_dates USING (business_id, contact_id)
