WITH cells AS (
    FROM (
        SELECT
            valid_from, valid_to, CAST(COLUMNS(* EXCLUDE (valid_from, valid_to)) AS VARCHAR)
        FROM (SELECT DISTINCT * FROM match_history WHERE valid_to IS NULL OR valid_to > valid_from)
    ) UNPIVOT INCLUDE NULLS (
        value FOR column_name
        IN (COLUMNS(* EXCLUDE (business_id, contact_id, lead_id, surrogate_id, valid_from, valid_to)))
    )
)
SELECT
    older.business_id, older.contact_id, older.lead_id, older.valid_to AS changed_at, older.column_name,
    older.value AS old_value, newer.value AS new_value
FROM cells AS older JOIN cells AS newer USING (business_id, contact_id, column_name)
WHERE older.lead_id IS NOT DISTINCT FROM newer.lead_id
    AND older.valid_to = newer.valid_from
    AND older.value IS DISTINCT FROM newer.value
