SELECT * FROM ${regular_season_games} WHERE year = 2019
