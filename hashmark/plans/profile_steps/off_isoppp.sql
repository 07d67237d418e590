SELECT team, offense_isoppp FROM ${offense_profile}
