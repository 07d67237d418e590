-- One row per season, side, team and statistic that has a value. Season NULL pools all of them.
WITH sides AS (
    SELECT *, unnest(['offense', 'defense']) AS side, unnest([offense, defense]) AS team,
        play_text LIKE '%pass%' AS is_pass, play_text LIKE '%run%' AS is_run
    FROM ${prepare_plays}
), samples AS (
    SELECT year, side, team, 'success' AS statistic, success::DOUBLE AS x FROM sides
    UNION ALL SELECT year, side, team, 'pass_success', success FROM sides WHERE is_pass
    UNION ALL SELECT year, side, team, 'rush_success', success FROM sides WHERE is_run
    UNION ALL SELECT year, side, team, 'isoppp', ppa FROM sides WHERE success = 1
    UNION ALL SELECT year, side, team, 'pass_isoppp', ppa FROM sides WHERE success = 1 AND is_pass
    UNION ALL SELECT year, side, team, 'rush_isoppp', ppa FROM sides WHERE success = 1 AND is_run
    UNION ALL SELECT year, side, team, ${down_kind}, run_attempt FROM sides
), means AS (
    SELECT year, side, team, statistic, avg(x) AS value
    FROM samples
    GROUP BY GROUPING SETS ((year, side, team, statistic), (side, team, statistic))
)
SELECT year, side, team, side || ' ' || statistic AS measure, value,
    avg(position) OVER (PARTITION BY year, side, statistic, round(value, 12))
        / count(*) OVER (PARTITION BY year, side, statistic) AS rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY year, side, statistic ORDER BY value) AS position
    FROM means
)
