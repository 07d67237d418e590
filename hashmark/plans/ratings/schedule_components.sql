WITH RECURSIVE sides AS (
    SELECT DISTINCT year, team, opponent
    FROM ${team_game_results}
    WHERE season_type = 'regular' AND team <> 'Unaffiliated'
), reached AS (
    SELECT year, team, team AS other FROM sides
    UNION
    SELECT r.year, r.team, s.opponent
    FROM reached r JOIN sides s ON s.year = r.year AND s.team = r.other
    WHERE s.opponent <> 'Unaffiliated'
)
SELECT year, team, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY ALL
