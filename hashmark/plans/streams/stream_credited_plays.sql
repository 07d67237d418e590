SELECT DISTINCT play_id, fetched_at, p.game_id, offense, play_type, ppa,
    player_id, stat_type_id, stat
FROM ${plays_without_nan} p JOIN play_stats USING (play_id)
WHERE player_id IS NOT NULL AND stat_type_id IS NOT NULL
