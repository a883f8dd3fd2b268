SELECT
    business_id,
    field,
    CASE
        WHEN contact_number = lead_phone THEN 'equal'
        WHEN ends_with(lead_phone, contact_number) THEN 'lead_longer'
        WHEN ends_with(contact_number, lead_phone) THEN 'contact_longer'
        WHEN ends_with(lead_phone, contact_number[2:]) THEN 'contact_digit_dropped'
        ELSE 'lead_digit_dropped'
    END AS arm,
    count(*) AS pairs,
    count(*) FILTER (NOT contact_email_match AND NOT contact_name_match) AS unconfirmed
FROM $matching_numbers
GROUP BY ALL
