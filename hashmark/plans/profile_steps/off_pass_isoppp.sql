SELECT team, pass_o_isoppp FROM ${offense_profile}
