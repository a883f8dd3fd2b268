-- The stored history after merging the next snapshot, before any audit. "change" tells what the merge did to a row.
WITH stored AS (SELECT *, row(*COLUMNS(* EXCLUDE (valid_from, valid_to))) AS content FROM match_history),
wanted AS (SELECT *, row(*COLUMNS(*)) AS content FROM $union_branches),
changes AS (
    SELECT
        *,
        CASE WHEN valid_to IS NULL AND NOT EXISTS (FROM wanted WHERE wanted.content IS NOT DISTINCT FROM stored.content)
            THEN 'closed' END AS change
    FROM stored
    UNION ALL BY NAME
    SELECT *, 'added' AS change
    FROM wanted
    WHERE NOT EXISTS (FROM stored WHERE valid_to IS NULL AND wanted.content IS NOT DISTINCT FROM stored.content)
)
SELECT * EXCLUDE (content) REPLACE (
    if(change = 'added', TIMESTAMPTZ '2024-02-01 13:00:00+00', valid_from) AS valid_from,
    if(change = 'closed', TIMESTAMPTZ '2024-02-01 13:00:00+00', valid_to) AS valid_to
)
FROM changes
