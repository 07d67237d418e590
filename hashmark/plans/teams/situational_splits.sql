WITH banded AS (
    SELECT year, offense AS team, down::VARCHAR AS d, run_attempt, success, yards_gained, ppa,
        CASE WHEN distance <= 3 THEN 'short' WHEN distance <= 7 THEN 'medium' ELSE 'long' END AS b,
        CASE
            WHEN yard_line < 50 THEN 'own_half' WHEN yard_line < 80 THEN 'far_half' ELSE 'red_zone'
        END AS z
    FROM ${prepare_plays}
    WHERE down BETWEEN 1 AND 4
), repeated AS (
    SELECT *, unnest(['all', d, d, 'all']) AS down,
        unnest(['all', 'all', b, 'all']) AS distance_band,
        unnest(['all', 'all', 'all', z]) AS field_zone
    FROM banded
)
SELECT year, team, down, distance_band, field_zone, count(*) AS play_count,
    avg(run_attempt) AS run_rate, avg(success) AS success_rate,
    avg(yards_gained) AS mean_yards, avg(ppa) AS mean_ppa
FROM repeated
GROUP BY ALL
