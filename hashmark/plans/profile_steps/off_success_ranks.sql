SELECT team, COLUMNS('success') FROM ${offense_profile}
