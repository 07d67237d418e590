SELECT game_id, (i - 1)::INT AS position,
    teams.explosive[i] AS explosive, teams.s1[i] AS s1, teams.s2[i] AS s2,
    teams.ppa[i] AS ppa, teams.s4[i] AS s4, teams.s5[i] AS s5
FROM (
    SELECT *, unnest(generate_series(1, greatest(
        len(teams.explosive), len(teams.s1), len(teams.s2),
        len(teams.ppa), len(teams.s4), len(teams.s5)
    ))) AS i
    FROM box_scores
)
