SELECT response_id, record_index,
    max(whole) FILTER (field = 'game_id') AS game_id,
    year, season_type, week,
    max(text) FILTER (field = 'provider') AS provider,
    max(number) FILTER (field = 'spread') AS spread,
    max(number) FILTER (field = 'over_under') AS over_under,
    fetched_at
FROM ${accepted_fields}
WHERE dataset = 'betting_lines'
GROUP BY ALL
