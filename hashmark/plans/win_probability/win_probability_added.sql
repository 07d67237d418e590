SELECT *,
    lead(win_prob) OVER (PARTITION BY game_id, spread_adjusted ORDER BY play_number) - win_prob
        AS home_wpa
FROM (SELECT DISTINCT * FROM win_probability WHERE NOT isnan(win_prob))
