WITH calendar AS (
    SELECT midnight::DATE AS day, (midnight + INTERVAL 13 HOUR) AT TIME ZONE 'UTC' AS run_time
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 DAY) AS series (midnight)
),
versions AS MATERIALIZED (
    SELECT
        business_id, contact_id, lead_id, matched, valid_from, coalesce(valid_to, 'infinity') AS until,
        (valid_from AT TIME ZONE 'UTC')::DATE AS opened_on, (valid_to AT TIME ZONE 'UTC')::DATE AS closed_on
    FROM $flagged_history
)
SELECT
    business_id,
    day,
    count(DISTINCT contact_id) FILTER (matched AND valid_from <= run_time AND until > run_time) AS matched_contacts,
    count(DISTINCT contact_id) FILTER (lead_id IS NULL AND valid_from <= run_time AND until > run_time)
        AS placeholder_contacts,
    count(*) FILTER (opened_on = day) AS opened,
    count(*) FILTER (closed_on = day) AS closed
FROM versions, calendar
GROUP BY ALL
