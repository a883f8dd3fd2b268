SELECT *, TIMESTAMPTZ '2024-02-01 13:00:00+00' AS valid_from, NULL::TIMESTAMPTZ AS valid_to
FROM $contact_lead_snapshot
