WITH counted AS (
    SELECT
        business_id,
        (SELECT count(*) FROM $audit_active_records WHERE business_id = business.business_id)
            AS detect_active_records,
        (SELECT count(*) FROM $audit_matched_and_unmatched WHERE business_id = business.business_id)
            AS detect_contact_matched_but_not_matched,
        (SELECT count(*) FROM $audit_first_match WHERE business_id = business.business_id)
            AS detect_more_than_one_first_match
    FROM (SELECT DISTINCT business_id FROM match_history) AS business
)
SELECT *, max(violations) OVER (PARTITION BY business_id) = 0 AS published
FROM counted UNPIVOT (violations FOR audit IN (COLUMNS('detect_.*')))
