WITH series AS (
    SELECT game_id, spread_adjusted, count(*) AS point_count,
        coalesce(sum(abs(home_wpa)), 0) AS total_swing,
        coalesce(max(abs(home_wpa)), 0) AS largest_swing,
        coalesce(list(win_prob > 0.5 ORDER BY play_number) FILTER (win_prob <> 0.5), []) AS sides,
        min(win_prob) AS low, max(win_prob) AS high
    FROM ${win_probability_added}
    GROUP BY ALL
)
SELECT s.game_id, spread_adjusted, point_count, total_swing, largest_swing,
    len([i FOR i IN range(1, len(sides)) IF sides[i] <> sides[i + 1]]) AS favourite_changes,
    r.team AS winner, CASE is_home WHEN true THEN low WHEN false THEN 1 - high END AS winner_low
FROM series s LEFT JOIN ${team_game_results} r ON r.game_id = s.game_id AND r.result = 'W'
