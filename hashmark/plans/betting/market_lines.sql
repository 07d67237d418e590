SELECT game_id, median(closing_spread) AS spread, median(closing_over_under) AS total
FROM ${closing_lines}
GROUP BY ALL
