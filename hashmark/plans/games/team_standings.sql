WITH sides AS (
    SELECT *, CASE result WHEN 'W' THEN 1 WHEN 'T' THEN 0.5 ELSE 0 END::DOUBLE AS credit
    FROM ${team_game_results}
), records AS (
    SELECT year, team, arg_max(conference, game_order) AS conference,
        count(*) FILTER (result = 'W') AS wins,
        count(*) FILTER (result = 'L') AS losses,
        count(*) FILTER (result = 'T') AS ties,
        sum(points_for - points_against)::BIGINT AS point_margin,
        avg(credit) AS win_share,
        avg(credit) FILTER (sides.conference = opponent_conference) AS conference_share
    FROM sides
    GROUP BY year, team
), schedules AS (
    SELECT s.year, s.team, avg(r.win_share) AS schedule_strength
    FROM sides s JOIN records r ON r.year = s.year AND r.team = s.opponent
    GROUP BY ALL
)
SELECT * EXCLUDE (conference_share), conference_share,
    if(conference_share IS NULL, NULL, rank() OVER (
        PARTITION BY year, conference ORDER BY conference_share DESC NULLS LAST
    )) AS conference_place
FROM records JOIN schedules USING (year, team)
