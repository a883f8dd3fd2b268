WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT DISTINCT business_id, this.contact_id, other.contact_id AS neighbour
    FROM $match_pairs AS this JOIN $match_pairs AS other USING (business_id, lead_id)
),
reached (business_id, contact_id, origin) AS (
    SELECT business_id, id, id FROM contacts
    UNION
    SELECT business_id, neighbour, origin FROM reached JOIN neighbours USING (business_id, contact_id)
    WHERE origin < neighbour
),
clustered AS (SELECT business_id, contact_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
SELECT
    *,
    count(*) FILTER (kind = 'contact') OVER members AS cluster_contacts,
    count(*) FILTER (kind = 'lead') OVER members AS cluster_leads
FROM (
    SELECT business_id, 'contact' AS kind, contact_id AS id, cluster_id FROM clustered
    UNION
    SELECT business_id, 'lead', lead_id, cluster_id FROM clustered JOIN $match_pairs USING (business_id, contact_id)
)
WINDOW members AS (PARTITION BY business_id, cluster_id)
