SELECT * FROM ${regular_season_plays} WHERE year = 2019
