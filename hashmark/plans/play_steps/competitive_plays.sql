SELECT * FROM ${plays_without_nan}
WHERE period = 1
    OR abs(offense_score - defense_score)
        <= CASE period WHEN 2 THEN 36 WHEN 3 THEN 26 WHEN 4 THEN 20 END
