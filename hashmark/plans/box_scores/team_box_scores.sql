SELECT game_id, position,
    if(isnan(explosive.overall.total), NULL, explosive.overall.total) AS overall_explosive,
    s1.team AS team,
    if(isnan(s1.m1), NULL, s1.m1) AS m1,
    if(isnan(s1.shared), NULL, s1.shared) AS shared,
    if(isnan(s2.m2), NULL, s2.m2) AS m2,
    if(isnan(ppa.overall.total), NULL, ppa.overall.total) AS overall_ppa,
    if(isnan(ppa.passing.total), NULL, ppa.passing.total) AS passing_ppa,
    if(isnan(ppa.rushing.total), NULL, ppa.rushing.total) AS rushing_ppa,
    if(isnan(s4.m4), NULL, s4.m4) AS m4,
    if(isnan(s5.m5), NULL, s5.m5) AS m5
FROM ${aligned_team_entries}
