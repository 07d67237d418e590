SELECT * FROM play_stats
WHERE year = 2019 AND game_id = (SELECT min(game_id) FROM play_stats WHERE year = 2019)
