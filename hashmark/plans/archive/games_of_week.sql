SELECT * FROM ${regular_season_games} WHERE week = 1
