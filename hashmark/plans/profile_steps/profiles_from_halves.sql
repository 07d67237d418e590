SELECT * FROM ${team_profiles}
