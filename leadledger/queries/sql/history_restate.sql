WITH damaged AS (FROM $audit_gate WHERE NOT published)
FROM $history_first_load SEMI JOIN damaged USING (business_id)
UNION ALL BY NAME
FROM match_history ANTI JOIN damaged USING (business_id)
