SELECT year, team, bool_or(side = 'offense') AS attacks, bool_or(side = 'defense') AS defends,
    max(value) FILTER (measure = 'offense success') AS offense_success,
    max(rank) FILTER (measure = 'offense success') AS o_success_rank,
    max(value) FILTER (measure = 'offense pass_success') AS passing_o_success,
    max(rank) FILTER (measure = 'offense pass_success') AS pass_o_success_rank,
    max(value) FILTER (measure = 'offense rush_success') AS rushing_o_success,
    max(rank) FILTER (measure = 'offense rush_success') AS rush_o_success_rank,
    max(value) FILTER (measure = 'offense isoppp') AS offense_isoppp,
    max(rank) FILTER (measure = 'offense isoppp') AS o_isoppp_rank,
    max(value) FILTER (measure = 'offense pass_isoppp') AS pass_o_isoppp,
    max(rank) FILTER (measure = 'offense pass_isoppp') AS pass_o_isoppp_rank,
    max(value) FILTER (measure = 'offense rush_isoppp') AS rush_o_isoppp,
    max(rank) FILTER (measure = 'offense rush_isoppp') AS rush_o_isoppp_rank,
    max(value) FILTER (measure = 'offense standard') AS std_downs_run_rate,
    max(value) FILTER (measure = 'offense passing') AS pass_downs_run_rate,
    max(value) FILTER (measure = 'defense success') AS defense_success,
    max(rank) FILTER (measure = 'defense success') AS d_success_rank,
    max(value) FILTER (measure = 'defense pass_success') AS passing_d_success,
    max(rank) FILTER (measure = 'defense pass_success') AS pass_d_success_rank,
    max(value) FILTER (measure = 'defense rush_success') AS rushing_d_success,
    max(rank) FILTER (measure = 'defense rush_success') AS rush_d_success_rank,
    max(value) FILTER (measure = 'defense isoppp') AS defense_isoppp,
    max(rank) FILTER (measure = 'defense isoppp') AS d_isoppp_rank,
    max(value) FILTER (measure = 'defense pass_isoppp') AS pass_d_isoppp,
    max(rank) FILTER (measure = 'defense pass_isoppp') AS pass_d_isoppp_rank,
    max(value) FILTER (measure = 'defense rush_isoppp') AS rush_d_isoppp,
    max(rank) FILTER (measure = 'defense rush_isoppp') AS rush_d_isoppp_rank
FROM ${ranked_statistics}
GROUP BY ALL
