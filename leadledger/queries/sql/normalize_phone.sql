SELECT business_id, id, field, raw, nullif(regexp_replace(raw, '\D', '', 'g'), '') AS cleaned
FROM contacts UNPIVOT INCLUDE NULLS (raw FOR field IN (phone, mobile))
