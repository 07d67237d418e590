SELECT team, rush_o_isoppp FROM ${offense_profile}
