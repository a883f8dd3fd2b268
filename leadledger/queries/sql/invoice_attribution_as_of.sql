SELECT
    business_id,
    date_trunc('month', updated_at AT TIME ZONE 'UTC')::DATE AS month,
    shown IS NOT NULL AS attributed,
    shown[1] AS lead_type,
    count(*) AS invoices
FROM (
    SELECT
        *,
        (
            SELECT [lead_type] FROM match_history
            WHERE business_id = sale.business_id AND contact_id = sale.contact_id AND contact_lead_first_match
                AND valid_from <= updated_at AND coalesce(valid_to, 'infinity') > updated_at
            ORDER BY valid_from DESC, lead_id NULLS LAST, lead_type NULLS LAST
            LIMIT 1
        ) AS shown
    FROM $sales AS sale
)
GROUP BY ALL
