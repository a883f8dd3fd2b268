WITH extracted AS (
    SELECT id AS business_id, 'businesses' AS table_name, NULL::TIMESTAMPTZ AS moment FROM businesses
    UNION ALL
    SELECT business_id, 'contacts', created_at FROM contacts
    UNION ALL
    SELECT business_id, 'leads', created_at FROM $live_leads
    UNION ALL
    SELECT id, 'invoices', updated_at FROM $qualifying_invoices JOIN businesses ON mongo_id = business_mongo_id
)
SELECT
    business_id, table_name, count(extracted.table_name) AS extracted_rows, min(moment) AS earliest, max(moment) AS latest
FROM (SELECT *, unnest(['businesses', 'contacts', 'leads', 'invoices']) AS table_name FROM $largest_businesses)
LEFT JOIN extracted USING (business_id, table_name)
GROUP BY business_id, table_name
