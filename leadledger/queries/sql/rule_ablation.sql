WITH ablated AS (
    SELECT
        business_id, contact_id, lead_order,
        [contact_email_match::INT, contact_phone_match::INT, contact_mobile_match::INT, contact_name_match::INT]
            AS flags,
        unnest(['email', 'phone', 'mobile', 'name']) AS rule,
        list_sum(flags) - unnest(flags) > 0 AS remains
    FROM $pairs_in_detail
)
SELECT
    business_id,
    rule,
    sum(lost)::BIGINT AS pairs_lost,
    count(*) - count(first_remaining) AS contacts_lost,
    count(*) FILTER (first_remaining > 1) AS first_lead_changed
FROM (
    SELECT
        business_id, rule, contact_id,
        count(*) FILTER (NOT remains) AS lost,
        min(lead_order) FILTER (remains) AS first_remaining
    FROM ablated
    GROUP BY ALL
)
GROUP BY ALL
