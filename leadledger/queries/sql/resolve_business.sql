SELECT id AS business_id, invoices.* FROM invoices JOIN businesses ON mongo_id = business_mongo_id
