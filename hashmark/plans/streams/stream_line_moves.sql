SELECT game_id, provider, fetched_at, lag(fetched_at) OVER w AS previous_fetched_at,
    spread, lag(spread) OVER w AS previous_spread, spread - previous_spread AS spread_move
FROM (SELECT DISTINCT * FROM betting_lines WHERE NOT isnan(spread))
WINDOW w AS (PARTITION BY game_id, provider ORDER BY fetched_at)
QUALIFY abs(spread_move) >= 1
