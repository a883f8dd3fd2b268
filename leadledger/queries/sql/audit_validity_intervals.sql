WITH intervals AS (SELECT *, coalesce(valid_to, 'infinity') AS until FROM match_history),
judged AS (
    SELECT
        *,
        (
            SELECT count(*) FROM intervals
            WHERE business_id = this.business_id AND contact_id = this.contact_id
                AND lead_id IS NOT DISTINCT FROM this.lead_id
                AND greatest(valid_from, this.valid_from) < least(until, this.until)
        ) AS sharing_an_instant
    FROM intervals AS this
)
SELECT
    business_id, contact_id, lead_id,
    count(*) AS versions,
    count(*) FILTER (until <= valid_from) AS bad_intervals,
    count(*) FILTER (sharing_an_instant > 1) AS overlapping_versions
FROM judged
GROUP BY ALL
HAVING bad_intervals + overlapping_versions > 0
