SELECT * EXCLUDE (response_id, record_index),
    CASE
        WHEN response_id IS NULL THEN 'kept'
        WHEN id IN (SELECT id FROM games) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM ${stored_and_waiting_games}
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY fetched_at DESC, response_id DESC NULLS FIRST, record_index DESC
)
