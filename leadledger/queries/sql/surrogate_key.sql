SELECT DISTINCT
    business_id, contact_id, lead_id, md5(concat(business_id, '|', contact_id, '|', lead_id)) AS surrogate_id
FROM match_history
