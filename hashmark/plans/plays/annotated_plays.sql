WITH valued AS (
    WITH plays AS (
        SELECT * FROM main.plays
        QUALIFY 1 = row_number() OVER (PARTITION BY play_id ORDER BY fetched_at DESC)
    )
    SELECT play_id, success, points_added
    FROM ${prepare_plays} JOIN ${expected_points_added} USING (play_id)
), chances AS (
    SELECT * FROM ${win_probability_added}
    WHERE spread_adjusted = 'false'
    QUALIFY 1 = row_number() OVER (PARTITION BY game_id, play_id ORDER BY play_number)
), players AS (
    SELECT play_id,
        min(player_id) FILTER (stat_type_id = 1) AS rusher_id,
        min(player_id) FILTER (stat_type_id IN (2, 4, 5, 7)) AS passer_id,
        min(player_id) FILTER (stat_type_id = 3) AS receiver_id
    FROM play_stats
    GROUP BY ALL
)
SELECT p.play_id, p.game_id, p.year, p.offense, success, points_added, d.result AS drive_result,
    r.conference, r.result AS game_result, spread, win_prob, home_wpa,
    rusher_id, passer_id, receiver_id
FROM ${latest_plays} p
LEFT JOIN valued v ON v.play_id = p.play_id
LEFT JOIN ${drive_summaries} d ON d.game_id = p.game_id AND d.drive_number = p.drive_number
LEFT JOIN ${team_game_results} r ON r.game_id = p.game_id AND r.team = p.offense
LEFT JOIN ${market_lines} m ON m.game_id = p.game_id
LEFT JOIN chances c ON c.game_id = p.game_id AND c.play_id = p.play_id
LEFT JOIN players s ON s.play_id = p.play_id
