WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY business_id ORDER BY first_invoice_date NULLS LAST, contact_id) AS place
    FROM $attach_first_invoice
)
SELECT
    business_id, lead_id, contact_id, first_invoice_date,
    place AS contact_first_invoice_order,
    row_number() OVER (PARTITION BY business_id, lead_id ORDER BY place) AS matched_order
FROM $match_pairs JOIN ranked USING (business_id, contact_id)
