SELECT * FROM match_history
WHERE valid_from <= TIMESTAMPTZ '2022-06-30 13:00:00+00'
    AND coalesce(valid_to, 'infinity') > TIMESTAMPTZ '2022-06-30 13:00:00+00'
