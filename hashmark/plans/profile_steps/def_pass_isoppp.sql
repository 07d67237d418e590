SELECT team, pass_d_isoppp FROM ${defense_profile}
