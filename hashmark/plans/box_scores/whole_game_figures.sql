SELECT game_id, position, overall_explosive, overall_ppa, passing_ppa, rushing_ppa
FROM ${team_box_scores}
