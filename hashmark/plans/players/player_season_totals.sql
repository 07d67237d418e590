SELECT year, player_id, stat, sum(value)::BIGINT AS total, count(*) AS game_count,
    max(value) AS best_game, sum(value) / count(*) AS per_game
FROM ${game_values}
GROUP BY ALL
