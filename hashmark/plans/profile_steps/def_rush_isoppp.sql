SELECT team, rush_d_isoppp FROM ${defense_profile}
