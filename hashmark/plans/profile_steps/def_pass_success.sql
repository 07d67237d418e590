SELECT team, passing_d_success FROM ${defense_profile}
