SELECT team, COLUMNS('isoppp') FROM ${defense_profile}
