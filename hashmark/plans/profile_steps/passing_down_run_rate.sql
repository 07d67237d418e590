SELECT team, pass_downs_run_rate FROM ${offense_profile}
