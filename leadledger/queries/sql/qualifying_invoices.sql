SELECT * FROM $as_of_filter
WHERE status IN ('paid', 'authorised', 'delivered', 'completed', 'processing', 'open', 'closed')
    OR source IN ('invoices', 'orders')
    OR integration IN ('csv')
