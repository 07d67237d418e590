WITH fields AS (
    SELECT *, [
        if(regexp_full_match(part, ' *-?(0|[1-9]\d*) *'), try_cast(part AS INT), NULL)
        FOR part IN json_extract_string(value, ['$.minutes', '$.seconds'])
    ] AS parts
    FROM ${accepted_fields}
    WHERE dataset = 'plays'
)
SELECT response_id, record_index,
    max(whole) FILTER (field = 'play_id') AS play_id,
    max(whole) FILTER (field = 'game_id') AS game_id,
    year, season_type, week,
    max(small) FILTER (field = 'drive_number') AS drive_number,
    max(small) FILTER (field = 'play_number') AS play_number,
    max(text) FILTER (field = 'offense') AS offense,
    max(text) FILTER (field = 'defense') AS defense,
    max(text) FILTER (field = 'home') AS home,
    max(text) FILTER (field = 'away') AS away,
    max(small) FILTER (field = 'offense_score') AS offense_score,
    max(small) FILTER (field = 'defense_score') AS defense_score,
    max(small) FILTER (field = 'period') AS period,
    any_value({'minutes': parts[1], 'seconds': parts[2]})
        FILTER (field = 'clock' AND json_type(value) = 'OBJECT') AS clock,
    max(small) FILTER (field = 'yard_line') AS yard_line,
    max(small) FILTER (field = 'down') AS down,
    max(small) FILTER (field = 'distance') AS distance,
    max(small) FILTER (field = 'yards_gained') AS yards_gained,
    max(text) FILTER (field = 'play_type') AS play_type,
    max(text) FILTER (field = 'play_text') AS play_text,
    max(number) FILTER (field = 'ppa') AS ppa,
    try_cast(max(text) FILTER (field = 'wallclock') AS TIMESTAMPTZ) AS wallclock,
    fetched_at
FROM fields
GROUP BY ALL
