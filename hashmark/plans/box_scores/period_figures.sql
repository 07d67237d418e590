SELECT * EXCLUDE (team_explosive, team_ppa) FROM ${period_sections}
