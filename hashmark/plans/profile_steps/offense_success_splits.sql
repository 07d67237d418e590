SELECT team, offense_success, passing_o_success, rushing_o_success FROM ${offense_profile}
