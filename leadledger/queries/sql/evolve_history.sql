SELECT
    * EXCLUDE (contact_name) REPLACE (
        CASE WHEN regexp_full_match(left(first_invoice_date, 10), '\d{4}-\d\d-\d\d') AND first_invoice_date >= '0001'
            THEN TRY_CAST(left(first_invoice_date, 10) AS DATE) END AS first_invoice_date
    ),
    NULL::TIMESTAMPTZ AS lead_created_at
FROM match_history
