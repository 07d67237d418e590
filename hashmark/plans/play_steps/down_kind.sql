CASE
    WHEN down = 1 OR (down = 2 AND distance < 8) OR (down >= 3 AND distance < 5) THEN 'standard'
    WHEN down >= 2 AND distance IS NOT NULL THEN 'passing'
END
