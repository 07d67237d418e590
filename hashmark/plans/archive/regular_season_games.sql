SELECT * FROM ${games_without_nan} WHERE season_type = 'regular' AND week BETWEEN 1 AND 14
