WITH sides AS ${team_game_results}, efficiency AS (
    SELECT game_id, offense AS team, count(*) AS snaps, sum(success) AS successes
    FROM ${prepare_plays}
    GROUP BY ALL
), history AS (
    SELECT s.game_id, s.team, count(e.game_id) AS games,
        avg(e.points_for - e.points_against) AS form, sum(successes) / sum(snaps) AS success
    FROM sides s
    LEFT JOIN (SELECT * FROM sides LEFT JOIN efficiency USING (game_id, team)) e
        ON e.team = s.team AND e.year = s.year
        AND (e.season_type <> 'regular', e.week) < (s.season_type <> 'regular', s.week)
    GROUP BY ALL
), known AS (
    SELECT *
    FROM sides
    JOIN history USING (game_id, team)
    LEFT JOIN ${rolling_recruiting_talent} USING (year, team)
)
SELECT h.game_id, h.year, h.team AS home, a.team AS away,
    h.games AS home_games, a.games AS away_games, h.form AS home_form, a.form AS away_form,
    h.success AS home_success, a.success AS away_success,
    h.talent AS home_talent, a.talent AS away_talent,
    m.spread, h.points_for - h.points_against AS home_margin
FROM known h
JOIN known a ON a.game_id = h.game_id AND h.is_home AND NOT a.is_home
LEFT JOIN ${market_lines} m ON m.game_id = h.game_id
