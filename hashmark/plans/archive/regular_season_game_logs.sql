SELECT * FROM player_game_logs WHERE season_type = 'regular' AND week BETWEEN 1 AND 14
