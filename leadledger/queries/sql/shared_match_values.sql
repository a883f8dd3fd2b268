SELECT
    business_id,
    row_number() OVER (PARTITION BY business_id ORDER BY count(*) DESC, kind, value)::INT AS rank,
    kind,
    value,
    count(DISTINCT contact_id) AS contacts,
    count(DISTINCT lead_id) AS leads,
    count(*) AS pairs
FROM $contact_values JOIN $lead_values USING (business_id, kind, value)
GROUP BY business_id, kind, value
HAVING pairs > 1
QUALIFY rank <= 10
