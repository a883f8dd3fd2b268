SELECT business_id, contact_id, min(date) AS first_invoice_date FROM $sales GROUP BY ALL
