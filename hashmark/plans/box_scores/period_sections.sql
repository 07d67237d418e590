SELECT game_id, position,
    explosive.team AS team_explosive,
    if(isnan(explosive.overall.total), NULL, explosive.overall.total) AS overall_explosive_total,
    if(isnan(explosive.overall.first_half), NULL, explosive.overall.first_half)
        AS overall_explosive_first_half,
    ppa.team AS team_ppa,
    if(isnan(ppa.overall.total), NULL, ppa.overall.total) AS overall_ppa_total,
    if(isnan(ppa.overall.first_half), NULL, ppa.overall.first_half) AS overall_ppa_first_half,
    if(isnan(ppa.passing.total), NULL, ppa.passing.total) AS passing_ppa_total,
    if(isnan(ppa.passing.first_half), NULL, ppa.passing.first_half) AS passing_ppa_first_half,
    if(isnan(ppa.rushing.total), NULL, ppa.rushing.total) AS rushing_ppa_total,
    if(isnan(ppa.rushing.first_half), NULL, ppa.rushing.first_half) AS rushing_ppa_first_half
FROM ${aligned_team_entries}
