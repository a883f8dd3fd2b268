SELECT * REPLACE (if(count(*) OVER (PARTITION BY business_id, id) > 1, valid_to, NULL) AS valid_to)
FROM $scd2_hard_deletes
