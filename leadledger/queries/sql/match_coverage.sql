SELECT *, matched_contacts / nullif(contacts, 0) AS match_rate
FROM (
    SELECT
        business.id AS business_id,
        (SELECT count(*) FROM contacts WHERE contacts.business_id = business.id) AS contacts,
        (SELECT count(*) FROM $live_leads AS lead WHERE lead.business_id = business.id) AS live_leads,
        count(lead_id) AS pairs,
        count(DISTINCT contact_id) AS matched_contacts,
        count(DISTINCT lead_id) AS matched_leads,
        count(DISTINCT contact_id)
            - count(DISTINCT contact_id) FILTER (contact_email_match OR contact_phone_match OR contact_mobile_match)
            AS name_only_contacts,
        count(DISTINCT lead_id) FILTER (rivals > 1) AS shared_leads
    FROM businesses AS business
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY business_id, lead_id) AS rivals FROM $match_pairs) AS pair
        ON pair.business_id = business.id
    GROUP BY business.id
)
