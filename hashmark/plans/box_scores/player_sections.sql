WITH s7 AS (
    SELECT game_id, e.player AS player, e.team AS team, if(isnan(e.m7), NULL, e.m7) AS m7
    FROM (SELECT game_id, unnest(players.s7) AS e FROM box_scores)
)
SELECT coalesce(p.game_id, s7.game_id) AS game_id, coalesce(p.player, s7.player) AS player,
    p.player AS player_ppa, p.team AS team_ppa, p.ppa AS ppa_ppa,
    s7.player AS player_s7, s7.team AS team_s7, s7.m7 AS m7_s7
FROM ${section_rows} p FULL JOIN s7 ON p.game_id = s7.game_id AND p.player = s7.player
