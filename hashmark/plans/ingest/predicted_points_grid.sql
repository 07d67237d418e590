WITH newest AS (
    SELECT response_id
    FROM ${response_statuses}
    WHERE dataset = 'predicted_points' AND status = 'ok'
        AND down BETWEEN 1 AND 4 AND distance BETWEEN 1 AND 99
    QUALIFY 1 = row_number() OVER (
        PARTITION BY down, distance ORDER BY fetched_at DESC, response_id DESC
    )
)
SELECT down, distance, yard_line, predicted_points, response_id
FROM ${decoded_grid_records} JOIN newest USING (response_id)
