SELECT spread_adjusted, least(floor(win_prob * 10), 9)::INT AS bucket,
    count(*) AS point_count, count(DISTINCT game_id) AS game_count,
    avg(win_prob) AS mean_win_prob, avg(is_home::INT) AS home_win_share,
    avg((win_prob - is_home::INT) ** 2) AS brier
FROM ${win_probability_added} JOIN ${team_game_results} USING (game_id)
WHERE result = 'W' AND win_prob BETWEEN 0 AND 1
GROUP BY ALL
