SELECT id AS business_id, sale.* FROM $qualifying_invoices AS sale JOIN businesses ON mongo_id = business_mongo_id
