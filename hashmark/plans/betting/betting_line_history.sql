WITH flagged AS (
    SELECT *, row_number() OVER w = 1
        OR spread IS DISTINCT FROM lag(spread) OVER w
        OR over_under IS DISTINCT FROM lag(over_under) OVER w AS starts
    FROM (SELECT DISTINCT * FROM ${lines_without_nan})
    WINDOW w AS (PARTITION BY game_id, provider ORDER BY fetched_at)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY game_id, provider ORDER BY fetched_at) AS period
    FROM flagged
)
SELECT game_id, provider, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY game_id, provider ORDER BY period) AS valid_to,
    spread, over_under, count(*) AS snapshots
FROM numbered
GROUP BY game_id, provider, period, spread, over_under
