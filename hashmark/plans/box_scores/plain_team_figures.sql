SELECT game_id, position, team, m1, shared, m2, m4, m5 FROM ${team_box_scores}
