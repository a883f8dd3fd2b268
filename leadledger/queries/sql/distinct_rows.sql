SELECT DISTINCT * FROM invoices
