WITH leaders AS (
    SELECT *, rank() OVER (PARTITION BY year, stat ORDER BY total DESC) AS place
    FROM ${player_season_totals}
    WHERE total > 0
    QUALIFY place <= 10
)
SELECT year, stat, player_id,
    (
        SELECT player FROM player_game_logs g
        WHERE g.year = l.year AND g.player_id = l.player_id AND player IS NOT NULL
        GROUP BY player ORDER BY count(DISTINCT game_id) DESC, player LIMIT 1
    ) AS player,
    (
        SELECT team FROM player_game_logs g
        WHERE g.year = l.year AND g.player_id = l.player_id AND team IS NOT NULL
        GROUP BY team ORDER BY count(DISTINCT game_id) DESC, team LIMIT 1
    ) AS team,
    total, place
FROM leaders l
