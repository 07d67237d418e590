SELECT team, COLUMNS('success') FROM ${defense_profile}
