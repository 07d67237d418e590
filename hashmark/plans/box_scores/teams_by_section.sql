SELECT game_id, position, explosive.team AS team_explosive, s1.team AS team_s1, s2.team AS team_s2,
    ppa.team AS team_ppa, s4.team AS team_s4, s5.team AS team_s5
FROM ${aligned_team_entries}
