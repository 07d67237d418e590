SELECT * REPLACE (if(isnan(win_prob), NULL, win_prob) AS win_prob)
FROM win_probability
WHERE spread_adjusted = 'false' AND game_id IN (SELECT id FROM ${season_games})
