WITH feed AS ${latest_plays}, gaps AS (
    SELECT game_id,
        play_number - lag(play_number, 1, 0) OVER (PARTITION BY game_id ORDER BY play_number) - 1
            AS gap
    FROM (SELECT DISTINCT game_id, play_number FROM feed WHERE play_number >= 1)
), totals AS (
    SELECT game_id, count(*) AS play_count,
        (SELECT coalesce(sum(gap), 0) FROM gaps g WHERE g.game_id = feed.game_id)::BIGINT
            AS missing_numbers,
        (SELECT coalesce(max(gap), 0) FROM gaps g WHERE g.game_id = feed.game_id)::BIGINT
            AS longest_gap,
        count(*) FILTER (play_type = 'End of Game') > 0 AS has_end,
        arg_max(offense_score::BIGINT + defense_score, play_id) AS feed_points
    FROM feed
    GROUP BY game_id
)
SELECT totals.*, id IS NOT NULL AS listed, home_points::BIGINT + away_points AS listed_points,
    coalesce(missing_numbers = 0 AND has_end AND feed_points = listed_points, false) AS complete
FROM totals LEFT JOIN ${latest_games} ON id = game_id
