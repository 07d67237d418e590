SELECT year, season_type, week,
    count(*) FILTER (fetched_at < TIMESTAMPTZ '2020-01-01 00:00:00+00') AS rows_before,
    count(*) AS rows_after,
    rows_after > rows_before AS rewritten
FROM plays
GROUP BY year, season_type, week
