SELECT team, COLUMNS('^defense_|^d_|_d_') FROM ${profile_columns} WHERE year IS NULL AND defends
