SELECT
    business_id, contact_id, lead_id, lead_type, lead_created_at, lead_order,
    count(*) OVER (PARTITION BY business_id, contact_id) AS matching_leads
FROM $pairs_in_detail
