SELECT *, TIMESTAMPTZ '2024-02-01 13:00:00+00' AS valid_from, NULL::TIMESTAMPTZ AS valid_to
FROM (FROM $live_leads INTERSECT FROM $live_leads_after_feed)
UNION ALL
SELECT *, TIMESTAMPTZ '2024-02-01 13:00:00+00', TIMESTAMPTZ '2024-02-04 13:00:00+00'
FROM (FROM $live_leads EXCEPT FROM $live_leads_after_feed)
UNION ALL
SELECT *, TIMESTAMPTZ '2024-02-04 13:00:00+00', NULL
FROM (FROM $live_leads_after_feed EXCEPT FROM $live_leads)
