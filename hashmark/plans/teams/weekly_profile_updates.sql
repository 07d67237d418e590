WITH regular AS (
    SELECT * FROM ${prepare_plays} WHERE season_type = 'regular'
), to_date AS (
    SELECT w.year, w.week, p.offense AS team, count(*) AS play_count,
        sum(success) / count(*) AS success_rate, avg(ppa) FILTER (success = 1) AS isoppp
    FROM (SELECT DISTINCT year, week FROM regular) w
    JOIN regular p ON p.year = w.year AND p.week <= w.week
    GROUP BY ALL
)
SELECT year, week, team, play_count, success_rate,
    (rank() OVER by_success + count(*) OVER by_success) / 2 / count(*) OVER weekly AS success_rank,
    isoppp,
    if(isoppp IS NULL, NULL, rank() OVER by_isoppp + count(*) OVER by_isoppp) / 2
        / count(isoppp) OVER weekly AS isoppp_rank,
    success_rate - lag(success_rate) OVER (PARTITION BY year, team ORDER BY week) AS success_change
FROM to_date
WINDOW weekly AS (PARTITION BY year, week),
    by_success AS (PARTITION BY year, week ORDER BY round(success_rate, 12)),
    by_isoppp AS (PARTITION BY year, week ORDER BY round(isoppp, 12) NULLS LAST)
