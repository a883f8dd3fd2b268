SELECT * FROM invoices WHERE updated_at <= TIMESTAMPTZ '2024-02-01 13:00:00+00'
