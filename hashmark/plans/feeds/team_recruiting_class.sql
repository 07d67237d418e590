SELECT * FROM ${all_team_recruiting} WHERE year = 2019
