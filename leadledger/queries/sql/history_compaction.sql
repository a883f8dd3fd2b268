-- A merged version runs from a start that no equal version reaches to the next end that none outlasts.
WITH sound AS (
    SELECT DISTINCT
        *, coalesce(valid_to, 'infinity') AS until, row(*COLUMNS(* EXCLUDE (valid_from, valid_to))) AS content
    FROM match_history
    WHERE valid_to IS NULL OR valid_to > valid_from
),
starts AS (
    FROM sound AS this WHERE NOT EXISTS (
        FROM sound WHERE content IS NOT DISTINCT FROM this.content
            AND valid_from < this.valid_from AND until >= this.valid_from
    )
),
ends AS (
    FROM sound AS this WHERE NOT EXISTS (
        FROM sound WHERE content IS NOT DISTINCT FROM this.content AND valid_from <= this.until AND until > this.until
    )
)
SELECT DISTINCT * EXCLUDE (until, content) REPLACE (
    (SELECT min(valid_to) FROM ends WHERE content IS NOT DISTINCT FROM starts.content AND until > starts.valid_from)
        AS valid_to
)
FROM starts
