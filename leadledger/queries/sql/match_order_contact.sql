SELECT
    business_id, contact_id, lead_id,
    lead_order IS NOT NULL AS matched,
    row_number() OVER (PARTITION BY business_id, contact_id ORDER BY lead_order NULLS LAST, lead_id)
        AS match_order_contact
FROM (FROM $pairs_in_detail UNION ALL BY NAME FROM $carry_forward)
