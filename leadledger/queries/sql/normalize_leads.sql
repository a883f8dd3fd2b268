SELECT * EXCLUDE (lead_day, deleted_at) FROM $all_clean_leads WHERE deleted_at IS NULL
