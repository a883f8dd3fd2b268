SELECT business_mongo_id, integration, outcome, count(*) AS invoices
FROM (
    SELECT
        *,
        CASE
            WHEN NOT EXISTS (FROM businesses WHERE mongo_id = business_mongo_id) THEN 'unknown_business'
            WHEN updated_at IS NULL THEN 'no_update_time'
            WHEN updated_at > TIMESTAMPTZ '2024-02-01 13:00:00+00' THEN 'future_update'
            WHEN NOT EXISTS (FROM $qualifying_invoices AS sale WHERE sale IS NOT DISTINCT FROM invoice)
                THEN 'not_a_sale'
            WHEN NOT EXISTS (
                FROM contacts JOIN businesses ON businesses.id = business_id
                WHERE mongo_id = business_mongo_id AND contacts.id = contact_id
            ) THEN 'unknown_contact'
            WHEN date IS NULL THEN 'no_date'
            ELSE 'counted'
        END AS outcome
    FROM invoices AS invoice
)
GROUP BY ALL
