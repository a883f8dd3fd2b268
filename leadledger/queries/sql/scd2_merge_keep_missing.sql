SELECT
    business_id, id, email, phone, mobile, name,
    run_time AS valid_from,
    lead(run_time) OVER (PARTITION BY business_id, id ORDER BY run_time) AS valid_to
FROM (
    SELECT * FROM $extract_runs
    QUALIFY [email, phone, mobile]
        IS DISTINCT FROM lag([email, phone, mobile]) OVER (PARTITION BY business_id, id ORDER BY run_time)
)
