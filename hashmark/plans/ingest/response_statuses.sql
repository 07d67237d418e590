SELECT * REPLACE (try_cast(body AS JSON) AS body),
    CASE
        WHEN dataset NOT IN (
            'plays', 'games', 'betting_lines', 'play_stats', 'predicted_points', 'box_scores'
        ) THEN 'unknown_dataset'
        WHEN body IS NULL OR regexp_full_match(body, '[[:space:]]*') THEN 'no_body'
        WHEN NOT json_valid(body) THEN 'malformed'
        WHEN dataset = 'box_scores' THEN
            if(list_has_any(json_keys(body), ['teams', 'players']), 'ok', 'wrong_shape')
        WHEN json_type(body) <> 'ARRAY' THEN 'wrong_shape'
        WHEN json_array_length(body) = 0 THEN 'empty'
        ELSE 'ok'
    END AS status
FROM responses
