WITH logged AS (
    SELECT game_id, player_id, stat, max(value) AS log_yards
    FROM ${game_values}
    WHERE stat IN ('rush_yds', 'pass_yds', 'rec_yds')
    GROUP BY ALL
), credited AS (
    SELECT game_id, player_id, ['rush_yds', 'pass_yds', 'rec_yds'][stat_type_id] AS stat,
        sum(yards)::BIGINT AS credited_yards
    FROM (
        SELECT game_id, player_id, stat_type_id, play_id, max(stat) AS yards
        FROM play_stats
        WHERE player_id IS NOT NULL AND stat_type_id IN (1, 2, 3)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN credited_yards IS NULL THEN 'log_only'
        WHEN log_yards IS NULL THEN 'credits_only'
        ELSE 'different'
    END AS finding
FROM logged FULL JOIN credited USING (game_id, player_id, stat)
WHERE log_yards IS DISTINCT FROM credited_yards
    AND game_id IN (SELECT game_id FROM player_game_logs INTERSECT SELECT game_id FROM play_stats)
