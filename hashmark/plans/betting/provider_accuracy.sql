SELECT year, provider, count(*) AS game_count,
    avg(abs(points_for - points_against + opening_spread)) AS opening_error,
    avg(abs(points_for - points_against + closing_spread)) AS closing_error,
    avg(points_for - points_against + closing_spread) AS home_bias,
    avg(abs(points_for + points_against - closing_over_under)) AS over_under_error
FROM ${closing_lines} JOIN ${team_game_results} USING (game_id)
WHERE is_home
GROUP BY ALL
