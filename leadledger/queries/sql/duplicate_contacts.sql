SELECT
    business_id,
    this.contact_id,
    min(other.contact_id) AS other_id,
    bool_or(kind = 'email') AS same_email,
    bool_or(kind = 'name') AS same_name,
    bool_or(kind = 'number') AS same_number
FROM $contact_values AS this JOIN $contact_values AS other USING (business_id, kind, value)
WHERE this.contact_id <> other.contact_id AND trim(value, ' ') <> ''
GROUP BY ALL
