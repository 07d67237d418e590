SELECT team, COLUMNS('^offense_|^o_|_o_|_run_rate$')
FROM ${profile_columns}
WHERE year IS NULL AND attacks
