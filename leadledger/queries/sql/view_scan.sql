SELECT * EXCLUDE (valid_to) FROM $current_rows
