WITH fields AS (
    SELECT *, coalesce(json_type(value), 'NULL') AS kind FROM ${accepted_fields}
), totals AS (
    SELECT dataset, count(DISTINCT (response_id, record_index)) AS records FROM fields GROUP BY ALL
)
SELECT dataset, field,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
    count(*) FILTER (kind = 'VARCHAR' AND number IS NOT NULL) AS quoted_numbers,
    count(*) FILTER (kind = 'VARCHAR' AND number IS NULL) AS strings,
    count(*) FILTER (kind = 'BOOLEAN') AS booleans,
    count(*) FILTER (kind IN ('OBJECT', 'ARRAY')) AS nested,
    count(*) FILTER (kind = 'NULL') AS nulls,
    max(records) - count(*) AS absent,
    count(DISTINCT response_id) AS responses_with
FROM fields JOIN totals USING (dataset)
GROUP BY dataset, field
