SELECT * FROM match_history
