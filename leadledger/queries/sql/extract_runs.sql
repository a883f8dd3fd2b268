SELECT DISTINCT * EXCLUDE (created_at), (extract_date + INTERVAL 13 HOUR) AT TIME ZONE 'UTC' AS run_time
FROM contact_extracts
