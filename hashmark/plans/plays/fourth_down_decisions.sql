WITH decisions AS (
    SELECT year, offense, play_type = 'Punt' AS punt, play_type LIKE 'Field Goal%' AS kick,
        NOT (punt OR kick) AS attempt,
        avg(attempt::INT) OVER (
            PARTITION BY year, least(greatest(distance, 1), 10), floor(spot / 10)
        ) AS league_rate
    FROM ${snaps}
    WHERE down = 4 AND COLUMNS(['offense', 'away', 'yard_line', 'distance']) IS NOT NULL
)
SELECT year, offense AS team,
    count(*) FILTER (punt) AS punts,
    count(*) FILTER (kick) AS kicks,
    count(*) FILTER (attempt) AS attempts,
    avg(attempt::INT) AS attempt_rate,
    avg(league_rate) AS expected_attempt_rate
FROM decisions
GROUP BY ALL
