SELECT game_id, e.player AS player, e.team AS team, if(isnan(e.ppa), NULL, e.ppa) AS ppa
FROM (SELECT game_id, unnest(players.ppa) AS e FROM box_scores)
