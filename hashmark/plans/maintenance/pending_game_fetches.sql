WITH expected AS (
    SELECT id AS game_id,
        unnest(['plays', 'box_scores', 'play_stats', 'win_probability']) AS dataset,
        year, season_type, week
    FROM ${latest_games}
    WHERE home_points IS NOT NULL AND away_points IS NOT NULL
), present AS (
    SELECT game_id, 'plays' AS dataset FROM plays
    UNION SELECT game_id, 'box_scores' FROM box_scores
    UNION SELECT game_id, 'play_stats' FROM play_stats
    UNION SELECT game_id, 'win_probability' FROM win_probability
)
SELECT e.*, count(r.response_id) AS attempts, max(r.fetched_at) AS last_attempt_at
FROM expected e
ANTI JOIN present USING (game_id, dataset)
LEFT JOIN responses r ON r.game_id = e.game_id AND r.dataset = e.dataset
GROUP BY ALL
