SELECT s.* FROM play_stats s JOIN ${season_games} g ON g.id = s.game_id WHERE s.year = 2019
