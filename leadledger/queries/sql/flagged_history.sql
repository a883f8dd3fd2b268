SELECT
    *,
    (true IN (contact_email_match, contact_phone_match, contact_mobile_match, contact_name_match)) IS TRUE AS matched
FROM match_history
