SELECT team,
    offense_success AS "offense success",
    passing_o_success AS "passing o success",
    rushing_o_success AS "rushing o success",
    offense_isoppp AS "offense isoppp",
    pass_o_isoppp AS "pass o isoppp",
    rush_o_isoppp AS "rush o isoppp",
    std_downs_run_rate AS "std downs run rate",
    pass_downs_run_rate AS "pass downs run rate",
    defense_success AS "defense success",
    passing_d_success AS "passing d success",
    rushing_d_success AS "rushing d success",
    defense_isoppp AS "defense isoppp",
    pass_d_isoppp AS "pass d isoppp",
    rush_d_isoppp AS "rush d isoppp"
FROM ${team_profiles}
