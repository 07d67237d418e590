SELECT * FROM ${season_betting_lines} WHERE week = 1
