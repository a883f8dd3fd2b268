SELECT *, converted_leads / nullif(live_leads, 0) AS conversion_rate
FROM (
    SELECT
        business_id,
        lead.lead_type,
        date_trunc('month', lead.lead_day)::DATE AS month,
        count(DISTINCT lead_id) AS leads,
        count(DISTINCT lead_id) FILTER (lead.deleted_at IS NULL) AS live_leads,
        count(DISTINCT lead_id) FILTER (contact_id IS NOT NULL) AS matched_leads,
        count(DISTINCT lead_id) FILTER (lead_order = 1) AS first_leads,
        count(DISTINCT lead_id) FILTER (lead_order = 1 AND first_invoice_date >= lead.lead_day) AS converted_leads
    FROM $all_clean_leads AS lead LEFT JOIN $pairs_in_detail USING (business_id, lead_id)
    GROUP BY ALL
)
