WITH checks (table_name, check_name, checked_rows, failing_rows) AS (
    SELECT 'businesses', 'missing_mongo_id', count(*), count(*) - count(mongo_id) FROM businesses
    UNION ALL
    SELECT 'businesses', 'shared_mongo_id', count(*),
        count(*) FILTER (EXISTS (FROM businesses WHERE mongo_id = this.mongo_id AND id <> this.id))
    FROM businesses AS this
    UNION ALL
    SELECT 'contacts', 'unknown_business', count(*), count(*) FILTER (business_id NOT IN (SELECT id FROM businesses))
    FROM contacts
    UNION ALL
    SELECT 'contacts', 'unmatchable', count(*), count(*) FILTER ((
        contact_email <> '' OR contact_name <> '' OR phone_length >= 5 OR mobile_length >= 5
        OR (contact_first_name <> '' AND contact_last_name <> '')
    ) IS NOT TRUE)
    FROM $normalize_contacts
    UNION ALL
    SELECT 'leads', 'unknown_business', count(*), count(*) FILTER (business_id NOT IN (SELECT id FROM businesses))
    FROM leads
    UNION ALL
    SELECT 'leads', 'unmatchable', count(*),
        count(*) FILTER ((lead_email <> '' OR lead_name <> '' OR phone_length >= 5) IS NOT TRUE)
    FROM $all_clean_leads
    UNION ALL
    SELECT 'invoices', 'unknown_business', count(*),
        count(*) FILTER (NOT EXISTS (FROM businesses WHERE mongo_id = business_mongo_id))
    FROM invoices
    UNION ALL
    SELECT 'invoices', 'repeated_row', count(*), count(*) - (SELECT count(*) FROM $distinct_rows) FROM invoices
)
FROM checks
