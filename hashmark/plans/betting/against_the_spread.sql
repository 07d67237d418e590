SELECT year, team,
    count(*) FILTER (cover > 0) AS covers,
    count(*) FILTER (cover < 0) AS misses,
    count(*) FILTER (cover = 0) AS pushes,
    avg(cover) AS mean_cover_margin,
    count(*) FILTER (points_for + points_against > total) AS overs,
    count(*) FILTER (points_for + points_against < total) AS unders
FROM (
    SELECT *, points_for - points_against + if(is_home, spread, -spread) AS cover
    FROM ${team_game_results} JOIN ${market_lines} USING (game_id)
    WHERE spread IS NOT NULL
)
GROUP BY ALL
