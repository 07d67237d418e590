SELECT team, std_downs_run_rate FROM ${offense_profile}
