SELECT team, rushing_o_success FROM ${offense_profile}
