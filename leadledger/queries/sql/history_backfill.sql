-- The snapshot of every single run, then one version per unbroken stretch of equal rows.
WITH runs AS (
    SELECT run, TIMESTAMPTZ '2020-01-01 13:00:00+00' + to_hours(24 * run) AS run_time
    FROM generate_series(0, DATE '2024-02-01' - DATE '2020-01-01') AS series (run)
),
with_live_lead AS (
    SELECT DISTINCT business_id, run
    FROM leads, runs
    WHERE (created_at > run_time) IS NOT TRUE AND (deleted_at <= run_time) IS NOT TRUE
),
paired AS (
    SELECT
        business_id, contact_id, lead_id, run, run_time,
        row_number() OVER (PARTITION BY business_id, contact_id, run ORDER BY lead_created_at NULLS LAST, lead_id) = 1
            AS is_first
    FROM $pairs_with_any_lead, runs
    WHERE (greatest(contact_created_at, lead_created_at) > run_time) IS NOT TRUE
        AND (deleted_at <= run_time) IS NOT TRUE
),
waiting AS (
    SELECT business_id, contact_id, run, run_time
    FROM $normalize_contacts
    JOIN with_live_lead USING (business_id)
    JOIN runs USING (run)
    LEFT JOIN (SELECT business_id, contact_id, min(run) AS first_run FROM paired GROUP BY ALL)
        USING (business_id, contact_id)
    WHERE (contact_created_at > run_time) IS NOT TRUE AND (first_run <= run) IS NOT TRUE
),
known_sales AS (
    SELECT DISTINCT
        business_id, contact_id, updated_at AS run_time,
        min(date) OVER (PARTITION BY business_id, contact_id ORDER BY updated_at) AS first_sale
    FROM $sales
),
snapshots AS (
    SELECT
        business_id, contact_id, lead_id, is_first, first_sale, run,
        run - row_number() OVER (PARTITION BY business_id, contact_id, lead_id, is_first, first_sale ORDER BY run)
            AS stretch
    FROM (FROM paired UNION ALL BY NAME FROM waiting)
    ASOF LEFT JOIN known_sales USING (business_id, contact_id, run_time)
),
versions AS (SELECT * EXCLUDE (run), min(run) AS first_run, max(run) AS last_run FROM snapshots GROUP BY ALL)
SELECT
    business_id, contact_id, lead_id, lead_type,
    md5(concat(business_id, '|', contact_id, '|', lead_id)) AS surrogate_id,
    contact.contact_email, contact.contact_phone, contact.contact_mobile,
    contact.contact_first_name, contact.contact_last_name, contact.contact_name,
    lead_email, lead_phone, lead_name,
    CAST(first_sale AS VARCHAR) AS first_invoice_date,
    is_first AS contact_lead_first_match,
    contact_email_match, contact_phone_match, contact_mobile_match, contact_name_match,
    (SELECT run_time FROM runs WHERE run = first_run) AS valid_from,
    (SELECT run_time FROM runs WHERE run = last_run + 1) AS valid_to
FROM versions
JOIN $normalize_contacts AS contact USING (business_id, contact_id)
LEFT JOIN $pairs_with_any_lead USING (business_id, contact_id, lead_id)
