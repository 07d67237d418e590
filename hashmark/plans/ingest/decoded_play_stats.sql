SELECT response_id, record_index, year, game_id,
    max(whole) FILTER (field = 'play_id') AS play_id,
    max(text) FILTER (field = 'team') AS team,
    max(whole) FILTER (field = 'player_id') AS player_id,
    max(small) FILTER (field = 'stat_type_id') AS stat_type_id,
    max(small) FILTER (field = 'stat') AS stat,
    fetched_at
FROM ${accepted_fields}
WHERE dataset = 'play_stats'
GROUP BY ALL
