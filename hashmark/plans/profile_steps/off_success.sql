SELECT team, offense_success FROM ${offense_profile}
