-- One row per top-level field of every accepted record, with each way of reading it.
WITH elements AS (
    SELECT * EXCLUDE (body), unnest(json_extract(body, '$[*]')) AS element,
        unnest(range(json_array_length(body)::BIGINT))::INT AS record_index
    FROM ${response_statuses}
    WHERE status = 'ok' AND dataset <> 'box_scores'
), members AS (
    SELECT * EXCLUDE (element), unnest(json_keys(element)) AS field,
        unnest(json_extract(element, '$.*')) AS value
    FROM elements
    WHERE json_type(element) = 'OBJECT'
), readings AS (
    SELECT *, value ->> '$' AS text,
        if(regexp_full_match(text, ' *-?(0|[1-9]\d*) *'), try_cast(text AS BIGINT), NULL) AS whole,
        if(regexp_full_match(text, ${number_pattern}), try_cast(text AS DOUBLE), NULL) AS number
    FROM members
)
SELECT *, try_cast(whole AS INT) AS small
FROM readings
QUALIFY bool_or(CASE dataset
    WHEN 'games' THEN field = 'id' AND whole IS NOT NULL
    WHEN 'betting_lines' THEN field = 'game_id' AND whole IS NOT NULL
    WHEN 'predicted_points' THEN field = 'yard_line' AND small IS NOT NULL
    ELSE field = 'play_id' AND whole IS NOT NULL
END) OVER (PARTITION BY response_id, record_index)
