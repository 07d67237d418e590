SELECT game_id, player, team_ppa AS team, ppa_ppa AS ppa, m7_s7 AS m7 FROM ${player_sections}
