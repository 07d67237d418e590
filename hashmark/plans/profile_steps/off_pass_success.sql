SELECT team, passing_o_success FROM ${offense_profile}
