WITH counts AS (
    SELECT response_id, count(DISTINCT record_index) AS records FROM ${accepted_fields} GROUP BY ALL
)
SELECT response_id, dataset, status,
    if(status = 'ok' AND dataset = 'box_scores', 1, coalesce(records, 0)) AS accepted,
    if(status = 'ok', json_array_length(body)::BIGINT - coalesce(records, 0), 0) AS rejected
FROM ${response_statuses} LEFT JOIN counts USING (response_id)
