SELECT team, offense_success, o_success_rank FROM ${offense_profile}
