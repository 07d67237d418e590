SELECT * FROM ${regular_season_lines} WHERE year = 2019
