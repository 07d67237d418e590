SELECT team, defense_success FROM ${defense_profile}
