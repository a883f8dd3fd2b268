SELECT * FROM match_history WHERE valid_to IS NULL
