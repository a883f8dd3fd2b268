WITH stored AS (SELECT *, row(*COLUMNS(* EXCLUDE (valid_from, valid_to))) AS content FROM $evolve_history),
snapshot AS (
    SELECT * EXCLUDE (contact_name) REPLACE (CAST(first_invoice_date AS DATE) AS first_invoice_date)
    FROM $union_branches
    LEFT JOIN (SELECT business_id, id AS lead_id, created_at AS lead_created_at FROM leads) USING (business_id, lead_id)
),
wanted AS (SELECT *, row(*COLUMNS(*)) AS content FROM snapshot),
merged AS (
    SELECT * REPLACE (
        CASE WHEN valid_to IS NULL AND NOT EXISTS (FROM wanted WHERE wanted.content IS NOT DISTINCT FROM stored.content)
            THEN TIMESTAMPTZ '2024-02-01 13:00:00+00' ELSE valid_to END AS valid_to
    )
    FROM stored
    UNION ALL BY NAME
    SELECT *, TIMESTAMPTZ '2024-02-01 13:00:00+00' AS valid_from
    FROM wanted
    WHERE NOT EXISTS (FROM stored WHERE valid_to IS NULL AND wanted.content IS NOT DISTINCT FROM stored.content)
),
blocked AS (
    SELECT business_id
    FROM merged
    WHERE valid_to IS NULL
    GROUP BY business_id, contact_id
    HAVING count(*) > greatest(count(DISTINCT lead_id), 1)
)
SELECT * EXCLUDE (content) FROM merged ANTI JOIN blocked USING (business_id)
UNION ALL BY NAME
FROM $evolve_history SEMI JOIN blocked USING (business_id)
