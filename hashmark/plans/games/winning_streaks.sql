WITH sides AS ${team_game_results}, runs AS (
    SELECT team,
        arg_min(game_id, game_order) AS first_game_id, arg_max(game_id, game_order) AS last_game_id,
        min(year) AS first_year, max(year) AS last_year, count(*) AS wins, max(game_order) AS finish
    FROM (
        SELECT *, game_order - row_number() OVER (PARTITION BY team ORDER BY game_order) AS run
        FROM sides
        WHERE result = 'W'
    )
    GROUP BY team, run
)
SELECT runs.* EXCLUDE (finish), s.opponent AS ended_by
FROM runs LEFT JOIN sides s ON s.team = runs.team AND s.game_order = finish + 1
WHERE wins >= 2
