SELECT response_id, record_index,
    max(whole) FILTER (field = 'id') AS id,
    year, season_type, week,
    try_cast(max(text) FILTER (field = 'start_time') AS TIMESTAMPTZ) AS start_time,
    max(text = 'true') FILTER (field = 'neutral_site' AND json_type(value) = 'BOOLEAN')
        AS neutral_site,
    max(text) FILTER (field = 'home') AS home,
    max(text) FILTER (field = 'away') AS away,
    max(text) FILTER (field = 'home_conference') AS home_conference,
    max(text) FILTER (field = 'away_conference') AS away_conference,
    max(small) FILTER (field = 'home_points') AS home_points,
    max(small) FILTER (field = 'away_points') AS away_points,
    max(number) FILTER (field = 'home_win_prob') AS home_win_prob,
    max(number) FILTER (field = 'excitement_index') AS excitement_index,
    fetched_at
FROM ${accepted_fields}
WHERE dataset = 'games'
GROUP BY ALL
