SELECT * FROM play_stats WHERE year = 2019
