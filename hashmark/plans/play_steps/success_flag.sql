SELECT *,
    (down >= 1 AND yards_dist >= CASE down WHEN 1 THEN 0.5 WHEN 2 THEN 0.7 ELSE 1 END)::INT
        AS success
FROM ${gain_ratio}
