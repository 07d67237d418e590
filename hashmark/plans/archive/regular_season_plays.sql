SELECT * FROM ${plays_of_weeks} WHERE season_type = 'regular'
