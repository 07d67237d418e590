WITH finished AS (
    SELECT * FROM ${latest_games}
    WHERE home <> away AND home_points IS NOT NULL AND away_points IS NOT NULL
), sides AS (
    SELECT id AS game_id, home AS team, away AS opponent, year, season_type, week, true AS is_home,
        home_conference AS conference, away_conference AS opponent_conference,
        home_points AS points_for, away_points AS points_against
    FROM finished
    UNION ALL
    SELECT id, away, home, year, season_type, week, false,
        away_conference, home_conference, away_points, home_points
    FROM finished
)
SELECT *,
    CASE
        WHEN points_for > points_against THEN 'W' WHEN points_for < points_against THEN 'L' ELSE 'T'
    END AS result,
    row_number() OVER (PARTITION BY team ORDER BY year, season_type <> 'regular', week, game_id)
        AS game_order
FROM sides
