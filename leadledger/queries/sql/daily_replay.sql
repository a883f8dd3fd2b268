WITH numbered AS (SELECT *, dense_rank() OVER (PARTITION BY business_id ORDER BY run_time) AS run FROM $extract_runs),
stretches AS (
    SELECT business_id, id, email, name, first_name, last_name, phone, mobile, stretch,
        min(run_time) AS valid_from, max(run) AS last_run
    FROM (
        SELECT *, run - row_number() OVER (
            PARTITION BY business_id, id, email, name, first_name, last_name, phone, mobile ORDER BY run
        ) AS stretch
        FROM numbered
    )
    GROUP BY ALL
)
SELECT
    * EXCLUDE (stretch, last_run),
    (SELECT min(run_time) FROM numbered WHERE business_id = stretches.business_id AND run = last_run + 1) AS valid_to
FROM stretches
