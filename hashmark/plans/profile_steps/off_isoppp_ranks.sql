SELECT team, COLUMNS('isoppp') FROM ${offense_profile}
