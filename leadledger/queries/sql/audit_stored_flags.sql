WITH cleaned AS (
    SELECT
        * EXCLUDE (contact_email, contact_name, contact_first_name, contact_last_name, lead_email, lead_name),
        lower(trim(COLUMNS(lambda name: name LIKE '%\_email' ESCAPE '\' OR name LIKE '%\_name' ESCAPE '\'), ' ')),
        regexp_replace(lead_phone, '\D', '', 'g') AS sent,
        [regexp_replace(number, '\D', '', 'g') FOR number IN [contact_phone, contact_mobile]] AS held,
        [
            least(length(number), length(sent)) >= 5 AND (
                ends_with(sent, number[1 + starts_with(number, '04')::INT:])
                OR ends_with(number, sent[1 + starts_with(number, '04')::INT:])
            )
            FOR number IN held
        ] AS fits
    FROM match_history
),
checks AS (
    SELECT
        business_id, contact_id, lead_id, valid_from,
        unnest(['contact_email_match', 'contact_phone_match', 'contact_mobile_match', 'contact_name_match'])
            AS column_name,
        unnest([contact_email_match, contact_phone_match, contact_mobile_match, contact_name_match])::VARCHAR AS stored,
        unnest([
            if(lead_id IS NOT NULL, rule IS TRUE, NULL) FOR rule IN [
                lead_email <> '' AND lead_email = contact_email,
                fits[1],
                fits[2],
                lead_name <> '' AND lead_name IN (contact_name, contact_first_name || ' ' || contact_last_name)
            ]
        ])::VARCHAR AS expected
    FROM cleaned
    UNION ALL
    SELECT
        business_id, contact_id, lead_id, valid_from,
        'surrogate_id', surrogate_id, md5(concat(business_id, '|', contact_id, '|', lead_id))
    FROM match_history
)
FROM checks WHERE stored IS DISTINCT FROM expected
