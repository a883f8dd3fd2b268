SELECT
    business_id,
    date_trunc('month', contact.first_invoice_date)::DATE AS sale_month,
    lead_id IS NOT NULL AS attributed,
    lead_type,
    count(*) AS contacts,
    count(*) FILTER (lead_day <= contact.first_invoice_date) AS lead_before_sale
FROM $attach_first_invoice AS contact
LEFT JOIN (FROM $pairs_in_detail WHERE lead_order = 1) USING (business_id, contact_id)
GROUP BY ALL
