WITH RECURSIVE members AS MATERIALIZED (
    SELECT
        business_id, contact_id, first_invoice_date,
        nullif(contact_email, '') AS email,
        if(mobile_length >= 5, contact_mobile, NULL) AS mobile,
        row_number() OVER (PARTITION BY business_id ORDER BY contact_created_at NULLS FIRST, contact_id) AS place
    FROM $normalize_contacts LEFT JOIN $first_invoice_dates USING (business_id, contact_id)
),
neighbours AS MATERIALIZED (
    SELECT business_id, this.place, other.place AS neighbour
    FROM members AS this JOIN members AS other USING (business_id)
    WHERE this.email = other.email OR this.mobile = other.mobile
),
reached (business_id, place, origin) AS (
    SELECT business_id, place, place FROM members
    UNION
    SELECT business_id, neighbour, origin FROM reached JOIN neighbours USING (business_id, place)
    WHERE origin < neighbour
)
SELECT
    business_id,
    arg_min(contact_id, place) AS golden_id,
    count(*) AS members,
    arg_max(email, place) FILTER (email IS NOT NULL) AS email,
    arg_max(mobile, place) FILTER (mobile IS NOT NULL) AS mobile,
    min(first_invoice_date) AS first_invoice_date
FROM members
JOIN (SELECT business_id, place, min(origin) AS oldest FROM reached GROUP BY ALL) USING (business_id, place)
GROUP BY business_id, oldest
