SELECT team, rushing_d_success FROM ${defense_profile}
