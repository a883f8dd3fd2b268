SELECT business_id, id, field, raw, lower(trim(raw, ' ')) AS cleaned
FROM contacts UNPIVOT INCLUDE NULLS (raw FOR field IN (email, name, first_name, last_name))
