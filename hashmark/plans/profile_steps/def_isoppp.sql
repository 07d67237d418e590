SELECT team, defense_isoppp FROM ${defense_profile}
