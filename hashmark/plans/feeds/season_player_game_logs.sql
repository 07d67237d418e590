SELECT * FROM ${regular_season_game_logs} WHERE year = 2019
