SELECT game_id, provider,
    arg_min(spread, l.fetched_at) AS opening_spread,
    arg_max(spread, l.fetched_at) AS closing_spread,
    closing_spread - opening_spread AS spread_move,
    arg_max(over_under, l.fetched_at) AS closing_over_under,
    count(*) AS snapshots
FROM (SELECT DISTINCT * FROM ${lines_without_nan}) l
JOIN ${latest_games} g ON g.id = l.game_id AND l.fetched_at < g.start_time
GROUP BY game_id, provider
