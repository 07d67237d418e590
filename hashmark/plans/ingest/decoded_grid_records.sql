SELECT response_id, record_index, down, distance,
    max(small) FILTER (field = 'yard_line') AS yard_line,
    max(number) FILTER (field = 'predicted_points') AS predicted_points
FROM ${accepted_fields}
WHERE dataset = 'predicted_points'
GROUP BY ALL
