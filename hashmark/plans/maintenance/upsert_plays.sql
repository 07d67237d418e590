SELECT * EXCLUDE (response_id, record_index),
    CASE
        WHEN response_id IS NULL THEN 'kept'
        WHEN play_id IN (SELECT play_id FROM plays) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM (SELECT * FROM ${latest_plays} UNION ALL BY NAME SELECT * FROM ${ingest_play_responses})
QUALIFY 1 = row_number() OVER (
    PARTITION BY play_id ORDER BY fetched_at DESC, response_id DESC NULLS FIRST, record_index DESC
)
